"""Pseudonymisation of PII with keyed, format-preserving surrogates.

Mentions are detected (see ``entities``) and deduplicated into entities. A surrogate is generated
for each entity (see ``lookalikes``), retrying on collision. The surrogate mapping is then joined
back to the mentions. Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.errors import ReelmoodError
from reelmood.llm import lookalikes
from reelmood.llm.entities import split_on_mentions, find_mentions, parse_mention
from reelmood.llm.frames import (
    ScratchDir,
    broadcast_if_light,
    lookup,
    unique_column_name,
)
from reelmood.llm.skew import get_hot_key_salts, salted_join

MAX_ATTEMPTS = 64


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``n_entities`` and ``entity_kinds`` columns.

    Detects e-mail addresses, phone, card, account and social security numbers, IP addresses,
    credentials, and names that have a title or a common given name. Surrogates preserve the type,
    script and format of the original, as well as titles, gendered endings and the gender of given
    names. The mapping from entity to surrogate is one-to-one across the corpus, regardless of
    spelling. Except for given names, no surrogate matches a real value in the corpus.

    Texts without mentions, including null and empty ones, are unchanged and have no entities. Long
    texts are never truncated. Duplicate rows and rows with a null id are retained and rewritten
    consistently. The output is deterministic for a given key and corpus.
    """
    docs_with_edits, edit_col = _with_replacements(docs, key)
    summary = {
        "n_entities": F.coalesce(F.col(edit_col)["n_entities"], F.lit(0)),
        "entity_kinds": F.coalesce(
            F.col(edit_col)["kinds"], F.array().cast("array<string>")
        ),
    }
    return docs_with_edits.withColumns(
        {"text": _apply_replacements(F.col(edit_col))} | summary
    ).drop(edit_col)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII as :func:`pseudonymise` does, without adding the summary columns."""
    docs_with_edits, edit_col = _with_replacements(docs, key)
    return docs_with_edits.withColumn(
        "text", _apply_replacements(F.col(edit_col))
    ).drop(edit_col)


def assign_surrogates(
    entities: DataFrame, key: bytes, scratch: ScratchDir
) -> DataFrame:
    """Add a ``surrogate`` to materialized, distinct rows of ``kind`` and canonical ``value``.

    A candidate is rejected if it collides with a real value or an assigned surrogate. Collisions
    within one attempt are resolved in favour of the smallest value. Given names skip the real-value
    check because they are permuted among themselves.
    """
    pending = entities
    assigned = entities.limit(0).withColumn("surrogate", F.col("value"))
    real_values = entities.filter("kind != 'given'").select(
        "kind", F.col("value").alias("surrogate")
    )
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        F.asc_nulls_first("value")
    )
    for attempt in range(MAX_ATTEMPTS):
        surrogate = lookalikes.generate_surrogate(
            key, F.col("kind"), F.col("value"), attempt
        )
        reserved = real_values.union(assigned.select("kind", "surrogate"))
        candidates = pending.withColumn("surrogate", surrogate).unionByName(
            reserved, allowMissingColumns=True
        )
        candidates = candidates.withColumn(
            "wins", F.row_number().over(collision_window) == 1
        )
        candidates = scratch.store(candidates.filter("value IS NOT NULL"))
        assigned = assigned.union(candidates.filter("wins").drop("wins"))
        pending = candidates.filter("NOT wins").select("kind", "value")
        if pending.count() == 0:
            return assigned
    raise ReelmoodError(f"no unused surrogates of kind {pending.first().kind} are left")


def _with_replacements(docs: DataFrame, key: bytes) -> tuple[DataFrame, str]:
    """Add a column of mention replacements and return the DataFrame and that column's name.

    The original PII values are kept in scratch storage only for the duration of this call.
    """
    if not key:
        raise ValueError("the key must not be empty")
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    exploded_mentions = F.posexplode(find_mentions(F.col("text"))).alias(
        "mention", "whole"
    )
    mentions = docs.select(row_key.alias("key"), exploded_mentions)
    parts = mentions.select(
        "*", F.posexplode(parse_mention(F.col("whole"))).alias("place", "part")
    )
    parts = parts.select("key", "mention", "place", "part.*")
    kind = F.when(F.col("surface") != "", F.col("kind"))
    value = lookalikes.canonicalize(F.col("kind"), F.col("surface"))

    with ScratchDir(docs.sparkSession, "surrogates") as scratch:
        parts = scratch.store(parts.withColumns({"kind": kind, "value": value}))
        pii_parts, non_pii_parts = parts.filter("kind IS NOT NULL"), parts.filter(
            "kind IS NULL"
        )
        entity_key = ["kind", "value"]
        entities = scratch.store(pii_parts.groupBy(entity_key).count())
        surrogates = assign_surrogates(entities.drop("count"), key, scratch)
        formatted = lookalikes.restore_formatting(
            F.col("kind"), F.col("surface"), F.col("surrogate")
        )
        pii_parts = salted_join(
            pii_parts,
            surrogates,
            entity_key,
            get_hot_key_salts(entities, entity_key),
            ["key"],
        )
        pii_parts = pii_parts.withColumn("surface", formatted)
        edit = F.struct(
            F.collect_set(F.struct("mention", "place", "surface")).alias("parts"),
            (F.max("mention") + 1).cast("bigint").alias("n_entities"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
        edits = non_pii_parts.unionByName(pii_parts.drop("surrogate")).groupBy("key")
        edits = scratch.result(edits.agg(edit.alias("value")))

    edit_col = unique_column_name(docs, "edit")
    edits = broadcast_if_light(edits, F.octet_length(F.to_json("value")))
    return lookup(docs, row_key, edits, edit_col), edit_col


def _apply_replacements(edit: Column) -> Column:
    """Rebuild ``text`` by interleaving the segments between mentions with the replacements."""

    def make_segment_part(surface: Column, mention_index: Column) -> Column:
        fields = {"mention": mention_index, "place": F.lit(-1), "surface": surface}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    segments = F.transform(split_on_mentions(F.col("text")), make_segment_part)
    text = F.array_join(F.sort_array(F.concat(segments, edit["parts"]))["surface"], "")
    return F.when(edit.isNull(), F.col("text")).otherwise(text)
