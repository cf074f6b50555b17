"""Ingest survey exports as they are uploaded and deduplicate their records."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, with_columns
from riskloom.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    repartition_if_small,
)
from riskloom.sources import survey_files
from riskloom.sources.tables import TEXT_ANSWER_COLUMNS
from riskloom.sources.upsert_table import UpsertTable
from riskloom.streaming.runner import process_new_files
from riskloom.vocabulary import ANSWERS


def survey_files_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream survey exports into ``survey_intake/`` and report the number of new records in each file."""
    folder = f"{resolve_output_dir(spark, output_dir)}/survey_intake"
    ingestor = SurveyIngestor(spark, folder)
    process_new_files(spark, data_dir, "survey_files", ingestor.consume, folder)
    return ingestor.file_report()


class SurveyIngestor:
    """Maintains ``records``: each distinct raw record with its earliest upload, even if that upload arrives late."""

    def __init__(self, spark: SparkSession, folder: str):
        self.records = UpsertTable(
            spark,
            f"{folder}/records",
            f"{TEXT_ANSWER_COLUMNS}, uploaded_at TIMESTAMP, file_id BIGINT",
            lambda versions: _get_earliest_uploads(
                versions, "max(batch_no) AS batch_no"
            ),
        )
        self.files = UpsertTable(
            spark,
            f"{folder}/files",
            "file_id BIGINT, accepted BOOLEAN, n_records BIGINT",
        )
        self.quarantine = UpsertTable(
            spark,
            f"{folder}/quarantine",
            "file_id BIGINT, missing_answers ARRAY<STRING>, body STRING",
        )

    def consume(self, uploads_df: DataFrame, batch_no: int) -> None:
        """Merge one micro-batch of uploads."""
        files_df = materialize(
            survey_files.split_survey_files(
                with_columns(repartition_if_small(uploads_df, "file_id"), text="body")
            )
        )
        rejected_df = files_df.where("NOT accepted").selectExpr(
            "file_id", "missing_answers", "text AS body"
        )
        records_df = _get_earliest_uploads(
            survey_files.explode_records(files_df, "uploaded_at", "file_id")
        )
        run_concurrently(
            uploads_df.sparkSession,
            lambda: self.records.upsert(records_df, batch_no),
            lambda: self.files.upsert(
                files_df.selectExpr("file_id", "accepted", "n_records"), batch_no
            ),
            lambda: self.quarantine.upsert(rejected_df, batch_no),
        )

    def file_report(self) -> DataFrame:
        """Return record counts per file. ``n_new`` counts the distinct records not found in any earlier upload."""
        new_counts_df = aggregate(
            self.records.read(), ["file_id"], "count(*) AS n_first"
        )
        joined_df = self.files.read().join(new_counts_df, "file_id", "left")
        return joined_df.selectExpr(
            "* EXCEPT (n_first)", "coalesce(n_first, 0) AS n_new"
        )


def _get_earliest_uploads(records_df: DataFrame, *extra_aggs: str) -> DataFrame:
    """Keep each record's earliest upload. The aggregation is sort-based, so a leading hash key speeds up comparisons."""
    group_keys = [f"xxhash64({', '.join(ANSWERS)}) AS fingerprint", *ANSWERS]
    earliest_df = aggregate(
        records_df,
        group_keys,
        "min(struct(uploaded_at, file_id)) AS upload",
        *extra_aggs,
    )
    return earliest_df.selectExpr("* EXCEPT (fingerprint, upload)", "upload.*")


JOBS = (survey_files_stream,)
