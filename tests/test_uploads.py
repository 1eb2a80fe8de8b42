from datetime import datetime
from itertools import product

import pytest

from ebbcast.functions.csv_text import field_count_sql, split_fields_sql
from ebbcast.limits import MAX_GROUP_ROWS
from ebbcast.operators.uploads import UploadedFiles
from ebbcast.plans.deliveries import scan_uploads
from ebbcast.sources.tables import SCHEMAS, create_small_dataframe

# Synthetic CSV files keyed by upload ID, several deliberately malformed. The dataset ID is upload_id // 10.
FILES = {
    10: ["n,word,ok", "5,ab,true", "0,c,FALSE", ",,"],
    11: ["", '"n",word,"ok"', '"+5.00","ab",True', "", "-0e3,c,false", "NA"],
    12: ["n,word,ok", "5,ab,true", "1,2,3,4"],
    13: ["n,word,ok", "0,c,FALSE", "5,ab,true", ",,"],
    14: ["n,word,ok", "5,ab,true", "0,c,FALSE", ",,"],
    20: ["a,b", "xy,z"],
    21: ["a,b", "x,yz"],
    22: ["a,B", "x,yz"],
    23: ["a,B", "x,yz", "x,yz"],
    24: ["big", "9007199254740993"],
    25: ["big", "9007199254740992"],
    30: [],
    31: ['a,"b', "1,2"],
    32: ["a,b", 'x"y,2', '"x"y,2', '"""",\\', "1"],
    33: ["only,a header"],
    40: [
        'same,same,"x,""y""",,wide,void,padded',
        "1,1.,true,١,9223372036854775807,, 1",
        "-2,.5e1,1,2,9223372036854775808,#N/A N/A,2",
        '3,1e999,"' + 'long ""text"", ' * 5000 + '",3,1,null,3',
    ],
    50: [
        'no,"TIME",Source,Destination,Protocol,Length,Info',
        '1,0.5,192.0.2.1,192.0.2.2,TCP,60,"a ""b"", c"',
        "2,NA",
        "3.0,1,a,b,c,4,d",
        "4,1,a,b,c, 4,d",
        "5,1,a,b,c,4,d,e",
    ],
    60: [
        "Date,end time,load,is_on,state,spare",
        *(
            f"2024-01-{1 + row % 28:02},{'soon' if row == 3 else '2024-02-01'},{900 if row == 3 else row % 7},"
            f"{('true', 'TRUE', 'False', '')[row % 4]},{'ab'[row % 2]}"
            for row in range(60)
        ),
    ],
}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("delivered")
    uploads = [
        (upload_id, upload_id // 10, datetime(2025, 3, 1), None) for upload_id in FILES
    ]
    files = {**FILES, 99: ["of an", "unknown upload"]}
    lines = [
        (upload_id, 3 * i, text)
        for upload_id, file_lines in files.items()
        for i, text in enumerate(file_lines)
    ]
    for table_name, rows in {"uploads": uploads, "upload_lines": lines[::-1]}.items():
        create_small_dataframe(spark, rows, SCHEMAS[table_name]).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def test_field_count_matches_number_of_split_fields(spark):
    lines = [
        ("".join(chars),)
        for length in range(7)
        for chars in product('",é\n', repeat=length)
    ]
    count_exprs = (
        f"{field_count_sql('line')} as counted",
        f"array_size({split_fields_sql('line')}) as cut",
    )
    assert (
        create_small_dataframe(spark, lines, "line string")
        .selectExpr(*count_exprs)
        .where("counted is distinct from cut")
        .isEmpty()
    )


def test_scan_detects_one_header_per_file_for_any_starting_line_number(spark):
    start_lines = {1: -5, 2: 0, 3: 1, 4: 10**15}
    lines = [
        (upload_id, start + i, text)
        for upload_id, start in start_lines.items()
        for i, text in enumerate([f"h{upload_id}", "7"])
    ]
    uploads_df = create_small_dataframe(
        spark,
        [
            (upload_id, upload_id, datetime(2025, 3, 1), None)
            for upload_id in start_lines
        ],
        SCHEMAS["uploads"],
    )
    files_df = UploadedFiles.scan(
        uploads_df, create_small_dataframe(spark, lines * 2, SCHEMAS["upload_lines"])
    ).files
    actual = sorted(files_df.select("upload_id", "header_line", "header").collect())
    assert actual == [
        (upload_id, start, [f"h{upload_id}"])
        for upload_id, start in start_lines.items()
    ]


def test_selected_lines_are_not_repartitioned_on_every_pass(
    spark, delivered, configure
):
    configure({MAX_GROUP_ROWS: 20})
    records_df = scan_uploads(spark, delivered).latest().records()
    assert (
        "RoundRobinPartitioning"
        not in records_df._jdf.queryExecution().executedPlan().toString()
    )
    assert records_df.count() == sum(
        len(FILES[upload_id]) - 1 for upload_id in (14, 25, 33, 40, 60)
    )
