"""Pseudonymize personal data (PII) with realistic surrogates that preserve referential integrity.

A surrogate is a deterministic function of a secret key, the entity and an attempt number, so any task can compute
it without a lookup. The corpus-wide pass only finds the few entities whose first attempt collides with another
surrogate or a real value; only their attempt numbers are joined to the documents.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.entities import find_mentions
from tallystar.llm.frames import (
    blockwise_udf,
    prefix_input_columns,
    stored,
    restore_input_columns,
)
from tallystar.llm.lookalikes import generate_surrogate, match_format
from tallystar.llm.texts import iter_blocks
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import release

MAX_ATTEMPTS = 40

_ENTITY_KEY = ["kind", "identity"]
_MENTION_SCHEMA = pa.schema(
    {"document": pa.int64(), "kind": pa.string(), "identity": pa.string()}
)
_REPLACEMENT_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_REWRITTEN_SCHEMA = (
    "text string, replacements array<struct<kind: string, start: long, end: long>>"
)


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace names, street, e-mail and IP addresses, phone, card, account and social security numbers, and secrets.

    All mentions of an entity in the corpus get the same surrogate, regardless of grouping or case. Distinct entities
    get distinct surrogates, and no surrogate equals a real value in the corpus. Returns every input row, with:

    - ``text``: the rewritten text;
    - ``replacements``: the kind and character span of each surrogate in the new text, and their count ``n_replaced``.

    The same ``key`` produces the same surrogates across corpora, barring collisions. If omitted, the key is derived
    from all entities: reruns are deterministic, but reproducing the key requires all the original values.

    Null texts, empty texts and texts without personal data are unchanged. Duplicate rows are rewritten identically.
    Ids do not affect the result. Other columns pass through.
    """
    keyed_docs = docs.select(_document_hash().alias("document"), "text")
    mentions = stored(
        keyed_docs.mapInArrow(
            _list_entities, "document long, kind string, identity string"
        )
    )
    entities = stored(mentions.select(*_ENTITY_KEY).distinct())
    key = _derive_key(entities) if key is None else key
    assigned = assign_surrogates(entities, key)
    retried_entities = stored(
        assigned.filter(F.col("attempt") > 0).select(*_ENTITY_KEY, "attempt")
    )
    retries = lookup_join(mentions, retried_entities, _ENTITY_KEY, "inner").groupBy(
        "document"
    )
    retries = stored(
        retries.agg(
            F.collect_set(F.struct(_entity_tag_column(key), "attempt")).alias("retries")
        )
    )
    # These tables contain the original PII, so release them as soon as this step is done.
    release(mentions, entities, assigned, retried_entities)

    rewrite_udf = blockwise_udf(
        lambda texts, attempts: _replace_mentions(texts, attempts, key),
        _REWRITTEN_SCHEMA,
    )
    joined = prefix_input_columns(docs, document=_document_hash()).join(
        retries, "document", "left"
    )
    output_columns = {
        "text": F.coalesce("rewritten.text", "given_text"),
        "n_replaced": F.size("rewritten.replacements").cast("long"),
        "replacements": F.col("rewritten.replacements"),
    }
    rewritten = joined.withColumn("rewritten", rewrite_udf("given_text", "retries"))
    return restore_input_columns(rewritten.withColumns(output_columns), *output_columns)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``identity``) a unique ``surrogate``, with the ``attempt`` that generated it.

    On a collision, real values take precedence, then the candidate with the fewest attempts. The others are retried.
    """

    def generate_candidates(
        kinds: pa.Array, identities: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), identities.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    real_values = entities.select(
        *_ENTITY_KEY, F.lit(-1).alias("attempt"), F.col("identity").alias("surrogate")
    )
    needs_retry = (
        F.row_number().over(
            Window.partitionBy("surrogate").orderBy("attempt", *_ENTITY_KEY)
        )
        > 1
    )
    pending = entities
    reserved = real_values
    to_release = []
    for attempt in range(MAX_ATTEMPTS):
        surrogate = F.arrow_udf(generate_candidates, "string")(
            *_ENTITY_KEY, F.lit(attempt)
        )
        candidates = pending.select(
            *_ENTITY_KEY, F.lit(attempt).alias("attempt"), surrogate.alias("surrogate")
        )
        assignments = stored(
            reserved.union(candidates)
            .withColumn("has_lost", needs_retry)
            .filter(F.col("attempt") >= 0)
        )
        release(*to_release)
        to_release = [assignments]
        pending = assignments.filter("has_lost")
        reserved = real_values.union(
            assignments.filter("NOT has_lost").drop("has_lost")
        )
        if pending.isEmpty():
            return assignments
    raise RuntimeError(f"Some entities still collide after {MAX_ATTEMPTS} attempts.")


def _document_hash() -> Column:
    """Return the document join key. Hash collisions are harmless: the documents just share their retry entries."""
    return F.xxhash64("doc_id", "text")


def _entity_tag_column(key: bytes) -> Column:
    def compute_tags(kinds: pa.Array, identities: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), identities.to_pylist())
        return pa.array(
            [_compute_entity_tag(key, *entity) for entity in entities], pa.binary()
        )

    return F.arrow_udf(compute_tags, "binary")(*_ENTITY_KEY).alias("tag")


def _compute_entity_tag(key: bytes, kind: str, identity: str) -> bytes:
    """Return an HMAC tag that identifies an entity without revealing its value."""
    return hmac.digest(key, f"tag:{kind}:{identity}".encode(), "sha256")[:16]


def _derive_key(entities: DataFrame) -> bytes:
    checksums = entities.agg(
        *[
            F.bit_xor(F.xxhash64(F.lit(salt), F.sha2("identity", 256), "kind"))
            for salt in range(4)
        ]
    )
    return hashlib.sha256(repr(tuple(checksums.first())).encode()).digest()


def _list_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        doc_hashes = block["document"].to_pylist()
        distinct_mentions = {
            (doc_hashes[row], mention.kind, mention.identity)
            for row, _, mentions in find_mentions(block["text"])
            for mention in mentions
        }
        yield pa.RecordBatch.from_struct_array(
            pa.array(sorted(distinct_mentions), pa.struct(_MENTION_SCHEMA))
        )


def _replace_mentions(texts: pa.Array, retries: pa.Array, key: bytes) -> pa.Array:
    """Return the rewritten text (null if unchanged) and the replacements for each row."""
    rewritten = [None] * len(texts)
    replacements = [[] for _ in range(len(texts))]
    for row, text, mentions in find_mentions(texts):
        attempt_by_tag = {
            retry["tag"]: retry["attempt"] for retry in retries[row].as_py() or ()
        }
        parts, cursor, shift = [], 0, 0
        for start, end, kind, identity in mentions:
            raw_surrogate = generate_surrogate(
                key,
                kind,
                identity,
                attempt_by_tag.get(_compute_entity_tag(key, kind, identity), 0),
            )
            surrogate = match_format(text[start:end], kind, raw_surrogate)
            parts += [text[cursor:start], surrogate]
            replacements[row].append(
                (kind, start + shift, start + shift + len(surrogate))
            )
            cursor = end
            shift = shift + len(surrogate) - (end - start)
        rewritten[row] = "".join([*parts, text[cursor:]])
    columns = [
        pa.array(rewritten, pa.string()),
        pa.array(replacements, pa.list_(_REPLACEMENT_TYPE)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "replacements"])
