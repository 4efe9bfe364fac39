"""Exact deduplication by a tree-merge of sorted digest runs.

Each input partition sorts its digests into a run. In each round, ``fan_in`` neighbouring nodes
exchange their runs: each node receives one subrange of their digest range from all of them, merges
those pieces, and keeps one entry per text. Each digest range is thus reduced along its own binomial
tree, all nodes stay busy with about one partition of data, and after ``log(partitions)`` rounds one
entry per text remains. A node receives a text once per run, however many duplicates it has.

Every merge guards against hash collisions: entries with equal digests are merged only if their
text length and an independent second hash also match. The texts themselves are never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.llm.arrays import Ragged, find_run_starts
from reportlake.llm.corpus import doc_id, filter_selected_documents, text_key
from reportlake.operators.grouping import attach
from reportlake.storage.scratch import materialize

DEDUP_KEY = ("digest", "n_bytes", "witness")

# Fields are big-endian so that entries sort as raw bytes: by dedup key, then preferred row first.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S32"),
        ("n_bytes", ">i8"),
        ("witness", ">i8"),
        ("shortness", ">u4"),
        ("lacks_id", "?"),
        ("biased_id", ">i8"),
        ("row_id", ">i8"),
        ("copies", ">i8"),
    ]
)
_SIGN_BIT = np.int64(-(2**63))
_RUNS_SCHEMA = "node long, digest_range long, run binary"
_SURVIVORS_SCHEMA = "digest binary, n_bytes long, witness long, keep_id long, keep_row long, group_size long"


def _merge(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs, keeping each text's preferred row and summing its row counts.

    NumPy's stable sort of byte strings detects presorted runs, so it acts as a multiway merge.
    """
    merged = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    group_starts = find_run_starts(*(merged[field] for field in DEDUP_KEY))
    deduped = merged[group_starts]
    deduped["copies"] = np.add.reduceat(merged["copies"].astype(np.int64), group_starts)
    return deduped


def _partition_run(
    run: np.ndarray, node: int, partners: int, n_ranges: int
) -> pa.RecordBatch:
    """Split a run by the next round's digest ranges and tag each piece with its shuffle key."""
    digest_prefix = (
        np.ascontiguousarray(run["digest"]).view(">u4")[::8].astype(np.int64)
    )
    digest_range = (digest_prefix * n_ranges) >> 32
    starts = find_run_starts(digest_range)
    pieces = Ragged(
        run.view(np.uint8), np.append(starts, len(run)) * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "node": np.full(len(starts), node // partners),
            "digest_range": digest_range[starts],
            "run": pieces.to_binary(),
        }
    )


def _build_leaf_runs(
    batches: Iterable[pa.RecordBatch], partners: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.ones(batch.num_rows, _ENTRY_DTYPE)
        entries["digest"] = Ragged.of_bytes(batch["digest"]).values.view("S32")
        for field in ("n_bytes", "witness", "row_id"):
            entries[field] = batch[field].to_numpy()
        entries["shortness"] = ~batch["n_chars"].to_numpy().astype(np.uint32)
        entries["lacks_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        entries["biased_id"] = batch["doc_id"].fill_null(0).to_numpy() ^ _SIGN_BIT
        nodes = batch["node"].to_numpy()
        for node in np.unique(nodes).tolist():
            yield _partition_run(
                _merge(entries[nodes == node]), node, partners, n_ranges
            )


def _merge_received_runs(pieces: pa.Table) -> np.ndarray:
    return _merge(
        Ragged.of_bytes(pieces["run"].combine_chunks()).values.view(_ENTRY_DTYPE)
    )


def _exchange(runs: DataFrame, partners: int, n_ranges: int) -> DataFrame:
    def merge_and_partition(pieces: pa.Table) -> pa.Table:
        node = pieces["node"][0].as_py()
        return pa.table(
            _partition_run(_merge_received_runs(pieces), node, partners, n_ranges)
        )

    return runs.groupBy("node", "digest_range").applyInArrow(
        merge_and_partition, _RUNS_SCHEMA
    )


def _merge_at_root(pieces: pa.Table) -> pa.Table:
    run = _merge_received_runs(pieces)
    run = run[run["copies"] > 1]
    digests = np.ascontiguousarray(run["digest"]).view(np.uint8)
    return pa.table(
        {
            "digest": Ragged(digests, np.arange(len(run) + 1) * 32).to_binary(),
            "n_bytes": run["n_bytes"].astype(np.int64),
            "witness": run["witness"].astype(np.int64),
            "keep_id": pa.array(
                run["biased_id"] ^ _SIGN_BIT, mask=run["lacks_id"].copy()
            ),
            "keep_row": run["row_id"].astype(np.int64),
            "group_size": run["copies"].astype(np.int64),
        }
    )


def plan_exchange_rounds(n_nodes: int, fan_in: int) -> list[tuple[int, int]]:
    """Return each round's number of nodes per exchange and resulting number of digest ranges."""
    if fan_in < 2:
        raise ValueError("At least two runs must meet in a merge.")
    rounds, n_ranges = [], 1
    while n_nodes > 1 or not rounds:
        partners = min(fan_in, n_nodes)
        n_nodes = -(-n_nodes // partners)
        n_ranges = n_ranges * partners
        rounds.append((partners, n_ranges))
    return rounds


def digest_rows(docs: DataFrame, ignored: str) -> DataFrame:
    """Compute each row's :data:`DEDUP_KEY`, ranking columns and partition id.

    The result is materialized so that task retries see the same values.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normalized = docs.select(
        doc_id(),
        text_key(),
        F.char_length(text).alias("n_chars"),
        F.regexp_replace(text, ignored, "").alias("compared"),
    )
    digests = normalized.withColumns(
        {
            "digest": F.unhex(F.sha2("compared", 256)),
            "n_bytes": F.octet_length("compared").cast("long"),
            "witness": F.xxhash64("compared"),
            "node": F.spark_partition_id(),
            "row_id": F.monotonically_increasing_id(),
        }
    )
    return materialize(digests.drop("compared"), "digests")


def merge_digests(digests: DataFrame, fan_in: int) -> DataFrame:
    """Reduce :func:`digest_rows` output to the retained row and size of each duplicate group."""
    n_nodes = 1 + (digests.agg(F.max("node")).first()[0] or 0)
    (partners, n_ranges), *remaining_rounds = plan_exchange_rounds(n_nodes, fan_in)
    build_runs = partial(_build_leaf_runs, partners=partners, n_ranges=n_ranges)
    runs = digests.drop("text_key").mapInArrow(build_runs, _RUNS_SCHEMA)
    for partners, n_ranges in remaining_rounds:
        runs = _exchange(runs, partners, n_ranges)
    return runs.groupBy("node", "digest_range").applyInArrow(
        _merge_at_root, _SURVIVORS_SCHEMA
    )


def find_exact_duplicates(
    docs: DataFrame, *, ignored: str = r"[\x20\x09-\x0D]+", fan_in: int = 8
) -> DataFrame:
    """Group rows whose ``text`` is identical after removing matches of the ``ignored`` regex.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the id of the group's retained row),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalized text) and ``text_key``.

    The row with the most code points is retained, with ties broken by smallest ``doc_id``, nulls
    last. Null, empty and blank texts form one group. Fully duplicated rows are each counted, and
    exactly one row per group is ``kept``. Texts are compared in full regardless of length. Other
    columns are ignored, and empty input produces empty output.
    """
    digests = digest_rows(docs, ignored)
    is_unique = F.col("keep_row").isNull()
    return attach(digests, merge_digests(digests, fan_in), DEDUP_KEY, "left").select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keep_row") == F.col("row_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows retained by :func:`find_exact_duplicates`, with all input columns."""
    return filter_selected_documents(
        docs, find_exact_duplicates(docs, **options), "kept"
    )
