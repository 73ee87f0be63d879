"""Task retries after a partial write, for tasks that write their own files. Texts and failures are synthetic."""

import time

from pyspark import TaskContext
from pyspark.sql.types import DataType

from martwright.llm.queries import word_encoding
from martwright.llm.token_shards import write_token_shards
from martwright.llm.tokenizing import Encoding
from martwright.llm.warc import RECORD_SCHEMA, read_warc, write_warc
from tests.llm.corpus import make_partitioned_df
from tests.support import rows_of, settings


def test_token_files_from_failed_attempts_are_ignored(spark, tmp_path):
    class FailOnceEncoding(Encoding):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0 and "last" in texts.to_pylist():
                raise OSError("the executor is gone")
            return super().encode(texts)

    encoding = word_encoding()
    docs_df = make_partitioned_df(
        spark,
        [(doc_id, f"text number {doc_id}") for doc_id in range(60)] + [(60, "last")],
    )
    baseline = write_token_shards(
        docs_df, str(tmp_path / "undisturbed"), encoding, shard_tokens=20
    )
    retried = write_token_shards(
        docs_df,
        str(tmp_path / "retried"),
        FailOnceEncoding(**vars(encoding)),
        shard_tokens=20,
    )
    assert len(list((tmp_path / "retried").glob("*.wm"))) > retried.manifest().count()
    assert rows_of(retried.checksums()) == rows_of(baseline.checksums())


def test_warc_records_are_written_exactly_once_when_every_task_is_retried(
    spark, tmp_path
):
    def fail_once(batches):
        """Fail the first attempt after writing has started, so that it leaves a partial file."""
        for batch_index, batch in enumerate(batches):
            if TaskContext.get().attemptNumber() == 0 and batch_index == 5:
                deadline = time.monotonic() + 20
                while not any(tmp_path.glob("_*")) and time.monotonic() < deadline:
                    time.sleep(0.05)
                raise OSError("the executor is gone")
            yield batch

    rows = [
        (f"r{i:03}", "resource", None, None, None, None, None, None, b"body" * 5000)
        for i in range(120)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 50_000}):
        records_df = make_partitioned_df(
            spark, rows, DataType.fromDDL(RECORD_SCHEMA)
        ).mapInArrow(fail_once, RECORD_SCHEMA)
        assert write_warc(records_df, str(tmp_path)) == len(rows)
    assert any(tmp_path.glob("_*")), "no attempt was interrupted"
    assert rows_of(read_warc(spark, str(tmp_path))) == rows
