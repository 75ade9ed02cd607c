"""Export documents as newline-delimited JSON files that can be posted to a search server's bulk endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, from_json, get, lit, split, struct, when

from docloom.files import SharedPath
from docloom.functions.json_values import to_json_with_nulls
from docloom.model import INDEX_NAME, to_ddl, get_document_types
from docloom.operators.bulk import ACTION_PREFIX, build_bulk_entry
from docloom.operators.films import rejection_reason
from docloom.sinks.releases import Releases

# Names of an export's two partitions and its document schema file.
REQUESTS = "requests"
QUARANTINE = "quarantine"
SCHEMA = "_schema"


class BulkExport:
    """A bulk export stored under ``path``. Each write atomically replaces the previous export."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._releases = Releases(spark, path)

    def write(self, documents: DataFrame, index: str = INDEX_NAME) -> str:
        """Write valid documents as action/document line pairs and quarantine the rest. Returns the requests path."""
        reason = rejection_reason()
        fields = get_document_types(documents.columns)
        rejected_json = to_json_with_nulls(struct(*fields, reason.alias("reason")))
        lines = documents.select(
            when(reason.isNull(), build_bulk_entry(index, tuple(fields)))
            .otherwise(rejected_json)
            .alias("value"),
            when(reason.isNull(), REQUESTS).otherwise(QUARANTINE).alias("part"),
        )
        with self._releases.new() as release_dir:
            lines.write.partitionBy("part").text(release_dir)
            SharedPath(self._spark, f"{release_dir}/{SCHEMA}").create_text(
                to_ddl(fields)
            )
        return f"{release_dir}/part={REQUESTS}"

    def read(self) -> DataFrame:
        """Return one row per line pair, with the parsed document, ``action_line`` and ``document_line``.

        Records are delimited by the start of each action line, so pairs stay intact across file splits.
        """
        lines = split("value", "\n")
        first = get(lines, 0)
        action = when(first.startswith(ACTION_PREFIX), first).otherwise(
            concat(lit(ACTION_PREFIX), first)
        )
        pairs = self._records(REQUESTS, f"\n{ACTION_PREFIX}").select(
            action.alias("action_line"), get(lines, 1).alias("document_line")
        )
        document = from_json("document_line", self._schema(), {"mode": "FAILFAST"})
        return pairs.withColumn("document", document).select(
            "document.*", *pairs.columns
        )

    def quarantine(self) -> DataFrame:
        rejected = from_json(
            "value", f"{self._schema()}, reason string", {"mode": "FAILFAST"}
        )
        return (
            self._records(QUARANTINE, "\n")
            .select(rejected.alias("rejected"))
            .select("rejected.*")
        )

    def _schema(self) -> str:
        return SharedPath(
            self._spark, f"{self._releases.require_current()}/{SCHEMA}"
        ).read_text()

    def _records(self, partition: str, separator: str) -> DataFrame:
        reader = self._spark.read.option("lineSep", separator)
        partition_dir = f"{self._releases.require_current()}/part={partition}"
        return reader.text(
            [partition_dir] if SharedPath(self._spark, partition_dir).exists() else []
        )
