"""Incrementally maintained token totals by source, language and tokenizer version."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, map_from_arrays

from calltide.llm.texts import annotate
from calltide.llm.tokenizer import BLOCK_BYTES, Tokenizer
from calltide.operators.joins import prepare_lookup
from calltide.session import materialize_with_metrics

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_TOTALS_DDL = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"
_SCHEMAS = {"totals": _TOTALS_DDL, "entries": f"doc_id long, {_TOTALS_DDL}"}
_SETTLED = "_settled"


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return one row per document and tokenizer, with ``doc_id``, the ``GROUP_KEYS`` and the ``MEASURES``.

    Null or empty text counts as one document with zero tokens and zero bytes.
    """

    def count_block(texts: pa.Array) -> list:
        return [tokenizer.encode(texts).sizes for tokenizer in tokenizers]

    version_by_column = {
        f"count_{i}": tokenizer.version for i, tokenizer in enumerate(tokenizers)
    }
    docs = docs.selectExpr(
        "CAST(doc_id AS BIGINT)",
        "CAST(source AS STRING)",
        "CAST(lang AS STRING)",
        "text",
    )
    counts_df = annotate(
        docs,
        count_block,
        ", ".join(f"{name} long" for name in version_by_column),
        BLOCK_BYTES,
    )
    counts_df = counts_df.withColumns(
        {"n_docs": expr("1L"), "n_bytes": expr("coalesce(octet_length(text), 0L)")}
    )
    count_by_version = map_from_arrays(
        lit(list(version_by_column.values())), array(*version_by_column)
    )
    return counts_df.select(
        "*", explode(count_by_version).alias("tokenizer", "n_tokens")
    ).select("doc_id", *GROUP_KEYS, *MEASURES)


class TokenRollup:
    """Maintains additive totals in ``folder``, committing each batch of changes exactly once.

    Each batch is converted to signed delta entries: retractions of the previous counts for deleted or
    revised documents, plus the counts for each new text. Only new texts are tokenized, and the deltas are
    added to the previous totals. Entries and totals are written to a new directory that becomes visible
    only once its empty commit marker exists, so a failed attempt has no effect. Concurrent writers are
    not supported.

    Earlier entries are read only for the id range that a batch retracts, and never for inserts. Every
    ``settle_every`` batches they are compacted into a single ledger that later batches start from, so a
    long-running rollup never has to scan more than that many directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tokenizers: Sequence[Tokenizer],
        settle_every: int = 64,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tokenizers = tokenizers
        self.settle_every = settle_every
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch and return True, or return False if it is already committed. Works with ``foreachBatch``.

        ``changes`` must have ``doc_id``, ``text``, ``source``, ``lang`` and ``change``, which is one of:

        - ``insert``: count the row, even if its id is null or has already been counted;
        - ``delete``: retract any counts that earlier batches recorded for the id;
        - ``revise``: delete, then insert. This also migrates the document to the rollup's current tokenizers.

        A null ``change`` is treated as an insert, and any other value raises an error. Row order within a
        batch does not matter: duplicate inserts and revisions are all counted, and each id is retracted
        once. An empty batch commits the totals unchanged. Batch ids must be increasing.
        """
        committed = self._committed()
        if batch_id in committed:
            return False
        if batch_id < max(committed, default=batch_id):
            raise ValueError(f"Batch {batch_id} comes after batch {max(committed)}")

        validated_change = """CASE WHEN change IS NULL THEN 'insert' WHEN change IN ('insert', 'delete', 'revise') THEN change
                     ELSE raise_error(concat('Unknown kind of change: ', change)) END AS change"""
        changes = changes.selectExpr(
            "doc_id", "text", "source", "lang", validated_change
        )
        additions = count_tokens(changes.filter("change != 'delete'"), self.tokenizers)
        active_attempts = self._unsettled(committed)
        retractions = self._taken_back(
            changes.filter("change != 'insert'"), active_attempts
        )

        should_compact = len(active_attempts) >= self.settle_every
        attempt = f"{batch_id}_{uuid.uuid4().hex}{_SETTLED if should_compact else ''}"
        self._write_entries(additions.unionByName(retractions), f"{attempt}/entries")
        if should_compact:
            self._write_entries(
                self._entries(active_attempts).union(self._read("entries", [attempt])),
                f"{attempt}/ledger",
            )
        deltas = self._read("entries", [attempt]).drop("doc_id")
        _sum_deltas(self.totals().unionByName(deltas), *GROUP_KEYS).write.parquet(
            f"{self.folder}/{attempt}/totals"
        )
        self._files.create(
            self._path(f"{self.folder}/commits/{attempt}"), False
        ).close()
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return the ``MEASURES`` by ``GROUP_KEYS`` after the latest batch, or the latest at or before ``as_of``.

        A null source or language forms its own group. Groups with no documents are omitted.
        """
        attempts = [
            name
            for batch_id, name in sorted(self._committed().items())
            if as_of is None or batch_id <= as_of
        ]
        return self._read("totals", attempts[-1:])

    def _committed(self) -> dict[int, str]:
        markers = self._files.globStatus(self._path(f"{self.folder}/commits/*")) or []
        names = [marker.getPath().getName() for marker in markers]
        return {int(name.partition("_")[0]): name for name in names}

    def _unsettled(self, committed: dict[int, str]) -> list[str]:
        """Return the committed attempts from the latest compaction onwards, or all of them if there is none."""
        attempts = [name for _, name in sorted(committed.items())]
        return attempts[
            max(
                (i for i, name in enumerate(attempts) if name.endswith(_SETTLED)),
                default=0,
            ) :
        ]

    def _entries(self, active_attempts: Sequence[str]) -> DataFrame:
        paths = (
            f"{self.folder}/{name}/{'ledger' if name.endswith(_SETTLED) else 'entries'}"
            for name in active_attempts
        )
        return self.spark.read.schema(_SCHEMAS["entries"]).parquet(*paths)

    def _taken_back(
        self, retracted_docs: DataFrame, active_attempts: Sequence[str]
    ) -> DataFrame:
        """Return the earlier entries for the ids in ``retracted_docs``, with their measures negated."""
        ids = retracted_docs.selectExpr("CAST(doc_id AS BIGINT)").distinct()
        ids, id_stats = materialize_with_metrics(
            ids, n_ids="count(doc_id)", least="min(doc_id)", greatest="max(doc_id)"
        )
        if not id_stats["n_ids"]:
            return self._entries([])
        return (
            self._entries(active_attempts)
            .filter(col("doc_id").between(id_stats["least"], id_stats["greatest"]))
            .join(prepare_lookup(ids), "doc_id", "left_semi")
            .selectExpr(
                "doc_id", *GROUP_KEYS, *(f"-{name} AS {name}" for name in MEASURES)
            )
        )

    def _write_entries(self, deltas: DataFrame, relative_path: str) -> None:
        """Write the net deltas sorted by id within each file, so that selective id lookups skip most Parquet pages."""
        _sum_deltas(deltas, "doc_id", *GROUP_KEYS).sortWithinPartitions(
            "doc_id"
        ).write.parquet(f"{self.folder}/{relative_path}")

    def _read(self, table: str, attempts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            *(f"{self.folder}/{name}/{table}" for name in attempts)
        )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    sums = deltas.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
