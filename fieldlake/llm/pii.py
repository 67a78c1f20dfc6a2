"""Pseudonymizes PII with realistic surrogates that are consistent across a corpus.

Masking every address as ``[EMAIL]`` produces unnatural training text and loses entity identity.
Instead, each entity gets a synthetic value of the same type, format, script and gender, derived
from a secret key. Every mention of an entity maps to the same surrogate, however it is written.
Joins over all entities ensure that surrogates are unique and never match a real corpus value.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.entities import Mention, find_mentions
from fieldlake.llm.frames import (
    carried,
    map_text,
    get_shuffle_partitions,
    valid_utf8_text,
)
from fieldlake.llm.names import GIVEN, NAME_KINDS
from fieldlake.llm.surrogates import (
    format_of,
    generate_keyed_numbers,
    propose_surrogate,
    render_surrogate,
)
from fieldlake.llm.workers import prepare_workers
from fieldlake.operators.sequences import row_number, with_window_measures
from fieldlake.operators.skew import lookup_join
from fieldlake.sources.scratch import materialize

# Attempt numbers for each sampling round. If all of them collide, the format is nearly exhausted.
ATTEMPT_RANGES = (range(2), range(2, 40))

_MENTIONS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, value: string>>"
)
_MENTION_FIELDS = list(
    zip(Mention._fields, [pa.int64(), pa.int64(), pa.string(), pa.string()])
)
_ENTITY_KEYS = ["kind", "value"]
_FAMILY_EXPR = f"if(kind IN {NAME_KINDS}, 'name', kind) AS family"
_MAX_WIDENINGS = 12
_MEMBERS_PER_ROW = 64


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``n_replaced``, the number of mentions replaced.

    Covers email and IP addresses, phone, card, bank account and social security numbers,
    passwords, tokens, private keys and person names. ``key`` must be secret and non-empty;
    otherwise the original numbers could be recovered by brute force.

    Texts without PII, including nulls, are returned unchanged and are not shuffled; they are
    scanned twice instead of being materialized. Each input row produces one output row with its
    other columns preserved, except an existing ``n_replaced``; ids are not used. Each text is
    processed in a single task, whatever its length, and empty input returns no rows. Detected
    entities remain in scratch storage until the application ends.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    mentions_col = map_text(_find_mentions_arrow, _MENTIONS_TYPE).alias("mentions")
    scanned_df = documents.select(carried(documents, "n_replaced"), mentions_col)
    clean_df = scanned_df.filter("size(mentions) = 0").select(
        "row.*", F.lit(0).alias("n_replaced")
    )
    pii_df = materialize(
        scanned_df.filter("size(mentions) > 0").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    mentions = pii_df.select("row_no", F.inline("mentions")).selectExpr(
        "*", _FAMILY_EXPR
    )
    surrogates = assign_surrogates(_resolve_entity_kinds(mentions), key).selectExpr(
        _FAMILY_EXPR, "value", "surrogate"
    )
    edits = (
        lookup_join(mentions, surrogates, ["family", "value"], ["row_no"])
        .groupBy("row_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, end, kind, surrogate))) AS edits"
            )
        )
    )
    rewritten_text = F.arrow_udf(_apply_edits, "string")(valid_utf8_text(), "edits")
    return (
        pii_df.select("row_no", "row")
        .join(edits, "row_no")
        .withColumn("text", F.col("row.text"))
        .select(F.col("row").withField("text", rewritten_text).alias("row"), "edits")
        .select("row.*", F.size("edits").alias("n_replaced"))
        .union(clean_df)
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind, value`` a unique ``surrogate`` that matches no original value.

    Candidates are sampled from each entity's format in an order derived from ``key``. Collisions
    are resolved by earliest attempt, then by smallest entity. If every attempt fails, the format
    is so full that enumerating it costs no more than processing its entities, so its unused values
    are assigned directly. A format is widened, with a warning, only once it is exhausted.
    """
    prepare_workers(entities.sparkSession)
    pending_df = originals_df = materialize(entities.select(*_ENTITY_KEYS).distinct())
    assigned_df = originals_df.withColumn("surrogate", F.col("value")).limit(0)
    widening, attempt_ranges = 0, list(ATTEMPT_RANGES)
    while not pending_df.isEmpty():
        reserved_df = originals_df.selectExpr("value AS surrogate").union(
            assigned_df.select("surrogate")
        )
        if should_enumerate := not attempt_ranges:
            candidates = _assign_unused_values(pending_df, reserved_df, key, widening)
        else:
            candidates = _generate_candidates(
                pending_df, key, attempt_ranges.pop(0), widening
            )
        accepted_df = materialize(
            candidates.groupBy("surrogate")
            .agg(F.min(F.struct("attempt", *_ENTITY_KEYS)).alias("claim"))
            .join(reserved_df, "surrogate", "left_anti")
            .groupBy("claim.kind", "claim.value")
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        if should_enumerate and accepted_df.isEmpty():
            _warn_format_exhausted(pending_df, widening)
            widening = widening + 1
            attempt_ranges = list(ATTEMPT_RANGES)
        assigned_df = assigned_df.union(accepted_df)
        pending_df = materialize(
            pending_df.join(accepted_df, _ENTITY_KEYS, "left_anti")
        )
    return assigned_df


def _resolve_entity_kinds(mentions: DataFrame) -> DataFrame:
    """Select the most frequent kind per family and value, using ``GIVEN`` only as a fallback."""
    priority = F.struct(F.col("kind") != GIVEN, "count", "kind")
    kind_counts = mentions.groupBy("family", *_ENTITY_KEYS).count()
    return kind_counts.groupBy("family", "value").agg(
        F.max_by("kind", priority).alias("kind")
    )


def _generate_candidates(
    entities: DataFrame, key: bytes, attempts: range, widening: int
) -> DataFrame:
    def sample_surrogates(kind: str, value: str) -> list[str]:
        return [
            propose_surrogate(key, kind, value, attempt, widening)
            for attempt in attempts
        ]

    candidates = entities.withColumn(
        "proposed", _map_rows(sample_surrogates, "array<string>", *_ENTITY_KEYS)
    )
    return candidates.select(
        *_ENTITY_KEYS, F.posexplode("proposed").alias("attempt", "surrogate")
    )


def _assign_unused_values(
    entities: DataFrame, reserved_df: DataFrame, key: bytes, widening: int
) -> DataFrame:
    """Match entities to unused values of the same format, ranking both by a keyed hash."""
    get_format = partial(format_of, widening=widening)

    def list_members(kind: str, value: str, start: int) -> list[str]:
        value_format = get_format(kind, value)
        return list(
            map(
                value_format.member,
                range(start, min(start + _MEMBERS_PER_ROW, value_format.size)),
            )
        )

    def rank_within_format(df: DataFrame, *id_cols: str) -> DataFrame:
        sort_key = _map_rows(
            lambda *parts: next(generate_keyed_numbers(key, "\0".join(parts))),
            "long",
            *id_cols,
        )
        hashed_df = materialize(df.withColumn("lot", sort_key))
        return with_window_measures(
            hashed_df, ["format"], ["lot", *id_cols], attempt=row_number()
        ).drop("lot")

    format_name = _map_rows(
        lambda *entity: get_format(*entity).name, "string", *_ENTITY_KEYS
    )
    entities = rank_within_format(
        entities.withColumn("format", format_name), *_ENTITY_KEYS
    )
    unused_df = (
        entities.dropDuplicates(["format"])
        .withColumn(
            "size",
            _map_rows(lambda *entity: get_format(*entity).size, "long", *_ENTITY_KEYS),
        )
        .withColumn(
            "first", F.expr(f"explode(sequence(0, size - 1, {_MEMBERS_PER_ROW}))")
        )
        .repartition(get_shuffle_partitions(entities))
        .withColumn(
            "members", _map_rows(list_members, "array<string>", *_ENTITY_KEYS, "first")
        )
        .select("format", F.explode("members").alias("surrogate"))
        .join(reserved_df, "surrogate", "left_anti")
    )
    return entities.join(
        rank_within_format(unused_df, "surrogate"), ["format", "attempt"]
    )


def _warn_format_exhausted(pending_df: DataFrame, widening: int) -> None:
    counts = sorted(pending_df.groupBy("kind").count().collect())
    summary = ", ".join(f"{count} {kind}" for kind, count in counts)
    if widening == _MAX_WIDENINGS:
        raise ValueError(f"No unused value of their type is left for: {summary}.")
    warnings.warn(
        f"Their format is used up, so it is widened for: {summary}.", stacklevel=3
    )


def _map_rows(function: Callable, result_type: str, *columns: str) -> Column:
    """Apply a scalar Python function to ``columns`` row by row using an Arrow UDF."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *(array.to_pylist() for array in arrays))))

    return F.arrow_udf(apply, result_type).asNondeterministic()(*columns)


def _find_mentions_arrow(texts: pa.Array) -> pa.Array:
    return pa.array(find_mentions(texts), pa.list_(pa.struct(_MENTION_FIELDS)))


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def iter_segments(text: str, text_edits: list[dict]) -> Iterator[str]:
        cursor = 0
        for edit in text_edits:
            yield text[cursor : edit["start"]]
            cursor = edit["end"]
            yield render_surrogate(
                edit["kind"], edit["surrogate"], text[edit["start"] : cursor]
            )
        yield text[cursor:]

    rewritten_texts = (
        "".join(iter_segments(text.as_py(), text_edits.as_py()))
        for text, text_edits in zip(texts, edits)
    )
    return pa.array(rewritten_texts, pa.string())
