"""Synthetic test data and a reference implementation of the network's forward pass."""

from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa

from ebbcast.model.settings import Schedule, TrainingSettings
from ebbcast.sources.tables import SCHEMAS, create_small_dataframe

TINY_TRAINING_SETTINGS = TrainingSettings(
    (6, 4, 8, 8),
    max_epochs=3,
    max_tuning_epochs=2,
    batch_size=16,
    schedule=Schedule(0.01),
)


def pandas_to_spark(spark, pdf: pd.DataFrame):
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def create_input_df(spark, table_name: str, rows):
    """Create a DataFrame for an input table from tuples or dicts. Columns missing from a dict are null."""
    schema = create_small_dataframe(spark, [], SCHEMAS[table_name]).schema
    full_rows = [
        [row.get(column) for column in schema.names] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, schema)


def save_tables(spark, output_dir, **tables) -> str:
    for name, rows in tables.items():
        create_input_df(spark, name, rows).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@contextmanager
def unreadable(files):
    """Temporarily corrupt the data pages of the given Parquet files so that reading them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        # Preserve the footer so that statistics-based file skipping still works.
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - 4 - footer_size)
            + content[-footer_size:]
        )
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def generate_noisy_wave(length: int, seed: int = 0) -> np.ndarray:
    step = np.arange(length)
    return (
        700
        + 300 * np.sin(step / 4)
        + 150 * np.cos(step / 11)
        + np.random.default_rng(seed).normal(0, 15, length)
    )


def generate_packet_log(num_rows: int) -> pd.DataFrame:
    """Generate a synthetic packet capture export, using IP addresses reserved for documentation."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "No": np.arange(1, num_rows + 1),
            "Time": np.arange(num_rows) / 8,
            "Source": [f"192.0.2.{host}" for host in rng.integers(1, 30, num_rows)],
            "Protocol": rng.choice(["TCP", "UDP", "TLSv1.2", "HTTP"], num_rows),
            "Length": generate_noisy_wave(num_rows).astype(int),
            "Info": [f"[ACK], seq={seq}" for seq in range(num_rows)],
        }
    )


def reference_forecasts(
    tensors: dict[str, np.ndarray], windows: np.ndarray
) -> np.ndarray:
    """Run the standard GRU and dense layer equations in float64 on windows of shape (window, step, feature)."""
    inputs = list(np.asarray(windows, np.float64).transpose(1, 0, 2))
    for layer in ("gru_1", "gru_2"):
        kernel, recurrent, bias = (
            tensors[f"{layer}/{param}"] for param in ("kernel", "recurrent", "bias")
        )
        states = [np.zeros((len(windows), len(recurrent)))]
        for x_t in inputs:
            x_z, x_r, x_h = np.split(x_t @ kernel + bias[0], 3, axis=1)
            recurrent_z, recurrent_r, recurrent_h = np.split(
                states[-1] @ recurrent + bias[1], 3, axis=1
            )
            update_gate = 1 / (1 + np.exp(-x_z - recurrent_z))
            reset_gate = 1 / (1 + np.exp(-x_r - recurrent_r))
            states.append(
                update_gate * states[-1]
                + (1 - update_gate) * np.tanh(x_h + reset_gate * recurrent_h)
            )
        inputs = states[1:]
    hidden = inputs[-1]
    for layer in ("dense_1", "dense_2"):
        hidden = np.maximum(
            hidden @ tensors[f"{layer}/kernel"] + tensors[f"{layer}/bias"], 0
        )
    return (hidden @ tensors["output/kernel"] + tensors["output/bias"])[:, 0]
