"""Python worker memory usage stays bounded regardless of the number of files read."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, lit, size

from tests import samples
from tests.helpers import collect_rows
from wattmill.functions import payloads
from wattmill.operators.scan import decode_files, scan_files
from wattmill.sources import files as folders
from wattmill.sources.landing import read_landed_files

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(("n_files", "n_records"), [(200, 2_000), (10_000, 1)])
def test_payload_udf_memory_is_bounded(spark, n_files, n_records):
    def parse_with_memory_usage(body, hint):
        return payloads._read_and_parse_payload(body, None, hint, False) | {
            "held": pa.total_allocated_bytes()
        }

    # The synthetic archive is at most a kilobyte compressed, regardless of its record count.
    body = samples.make_zip(
        {"lines.csv": b"name,flow\n" + (b"x" * 100 + b",1\n") * n_records}
    )
    result_type = pa.struct([*payloads._CELLS_TYPE, ("held", pa.int64())])
    parsed = payloads._make_payload_udf(parse_with_memory_usage, result_type)(
        lit(body), lit("name")
    )
    files_df = spark.range(n_files, numPartitions=1).select(parsed.alias("it"))
    [(n_read, memory_growth)] = collect_rows(
        files_df.select(F.sum(size("it.cells")), F.max("it.held") - F.min("it.held"))
    )
    assert n_read == n_files * n_records
    assert memory_growth < 8 * 2**20


def test_parsed_cells_stay_aligned_with_files_across_batches(spark):
    body = format_string("number\n%d\n", expr("id div 3")).cast("binary")
    null_string = lit(None).cast("string")
    parsed = payloads.parse_payload(
        body, null_string, null_string, lit(False), null_string, null_string
    )
    files_df = spark.range(1_000, numPartitions=1).select("id", parsed["cells"])
    assert collect_rows(files_df) == [
        (file_id, [[str(file_id // 3)]]) for file_id in range(1_000)
    ]


@pytest.mark.parametrize("read", [decode_files, scan_files])
def test_readers_limit_arrow_batch_size_unless_already_configured(spark, awkward, read):
    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_CONF)
    read(read_landed_files(session, awkward))
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "16m"
    session.conf.set(MAX_BATCH_BYTES_CONF, "100m")
    read(read_landed_files(session, awkward))
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "100m"


def test_write_files_limits_arrow_batch_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_CONF)
    files_df = session.sql(
        "SELECT 'lines.csv' AS raw_relpath, CAST('name,flow' AS binary) AS body"
    )
    folders.write_files(files_df, f"file:{tmp_path}")
    assert (tmp_path / "lines.csv").read_bytes() == b"name,flow"
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "16m"


def test_large_folder_is_fully_listed_and_read_in_bounded_batches(tmp_path):
    bodies = {f"{index}.csv": b"%04d" % index * 1_000 for index in range(2_500)}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    root_entry = {
        "raw_relpath": [""],
        "is_folder": [True],
        "modified_at": pa.nulls(1, pa.timestamp("us")),
        "length": [0],
    }
    entry_batches = list(
        folders._list_entries(
            [pa.record_batch(root_entry)], f"file:{tmp_path}", recursive=True
        )
    )
    body_batches = list(folders._read_bodies(entry_batches, f"file:{tmp_path}"))
    assert {
        file["raw_relpath"]: file["body"]
        for batch in body_batches
        for file in batch.to_pylist()
    } == bodies
    assert max(map(len, entry_batches)) <= 1_000
    assert max(batch["body"].nbytes for batch in body_batches) < 3 * 2**20
