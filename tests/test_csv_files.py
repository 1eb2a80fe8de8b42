from datetime import datetime

import pytest

from ebbcast.functions.csv_text import inferred_type_sql, lenient_type_flag_sql
from ebbcast.functions.sql import aggregate
from ebbcast.operators.time_spellings import TimestampFormats
from ebbcast.sources.tables import create_small_dataframe


def test_infers_timestamp_format_from_all_column_values(spark, configure):
    # 02:30 on 9 March falls in this time zone's DST gap, which must not affect parsing.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    columns = {
        "iso": (["2025-03-09T02:30:00", "2025-03-01", None], 0),
        "slashes": (["2025/03/09 02:30"], 1),
        "ambiguous": (["03/09/2025 02:30", "12/12/2025"], 2),
        "day first": (["09/03/2025 02:30", "13/03/2025"], 3),
        "named": (["09-Mar-2025 02:30:00", "29-Feb-2024"], 4),
        "mixed": (["2025/03/09", "03/09/2025"], None),
        "void": ([None], None),
    }
    invalid = (
        "",
        "09-mar-2025",
        "30-Feb-2025",
        "0000/01/01",
        "2025/03/09 24:00",
        "2025/3/9",
        "2025/03/09\n",
    )
    columns |= {text: ([text], None) for text in invalid}
    rows = [
        (name, pos, text)
        for name, (texts, _) in columns.items()
        for pos, text in enumerate(texts)
    ]
    cells_df = create_small_dataframe(
        spark, rows, "name string, place int, time_text string"
    )
    formats = TimestampFormats.fit(cells_df, ["name"])
    for row in formats.transform(cells_df).where("place = 0").collect():
        format_id = columns[row.name][1]
        assert row[3:] == (
            (None,) * 7
            if format_id is None
            else (format_id, datetime(2025, 3, 9, 2, 30), 2, 6, 1, 3, 9)
        )
    assert {row.name for row in formats.dropped().collect()} == {
        "mixed",
        "void",
        *invalid,
    }


def test_infers_types_of_padded_numbers_without_trimming(spark, capsys):
    expected_types = {
        " \t+7\t ": "long",
        " 1.5e3 ": "double",
        "\t-Inf": "double",
        "true": "boolean",
    }
    expected_types |= dict.fromkeys(
        [" ", "1 2", "7\n", "x inf", "1.5x", " true", f" {2**63} "], "string"
    )
    cells_df = create_small_dataframe(spark, zip(expected_types), "text string")
    inferred_df = aggregate(
        cells_df, ["text"], kind=inferred_type_sql(lenient_type_flag_sql("text"))
    )
    assert dict(inferred_df.collect()) == expected_types
    inferred_df.explain()
    assert "trim(" not in capsys.readouterr().out
