"""Replace PII with synthetic values of the same type, using only built-in Spark functions.

Unlike a placeholder such as ``[EMAIL]``, a surrogate keeps the text natural for training. The
mapping from entities to surrogates is one-to-one across the corpus, which preserves coreference.
Given names keep their gender and script, and numbers keep their format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.errors import DataQualityError
from chalkline.llm.corpus import passthrough_columns, unique_column_name
from chalkline.llm.entities import (
    ALL_GIVEN_NAMES,
    GIVEN_NAME,
    dispatch_by_entity_type,
    build_given_name_mapping,
    has_mention,
    classify_mention,
    mention_pattern,
)
from chalkline.operators.joins import look_up
from chalkline.runtime import add_columns_with_pushdown_barrier, materialize

MAX_ATTEMPTS = 64


def replace_entities(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Covers email, IP, MAC and street addresses; phone, card, account and social security numbers;
    access tokens; and names that the text introduces. Texts without PII, including null and empty
    ones, pass through unchanged and are not shuffled. No other column is read, duplicate rows are
    preserved, and empty input returns empty output.

    Anyone who knows ``secret`` can test guesses of the original values. It appears in the query
    plan, so add it to ``spark.sql.redaction.string.regex`` if others can read the plans.
    """
    docs = docs.select(*passthrough_columns(docs, ["n_replaced"]))
    row_id_col, pattern_col, replacements_col = (
        unique_column_name(docs, name) for name in ("row", "pattern", "new")
    )
    text = F.col("text")
    helper_cols = {
        row_id_col: F.monotonically_increasing_id(),
        pattern_col: mention_pattern(text),
    }
    pii_docs = materialize(docs.filter(has_mention(text)).withColumns(helper_cols))

    matches = F.posexplode(F.regexp_extract_all(text, F.col(pattern_col), 0)).alias(
        "place", "mention"
    )
    mention, kind = F.col("mention"), F.col("kind")
    mentions = add_columns_with_pushdown_barrier(
        pii_docs.select(row_id_col, matches), kind=classify_mention(mention)
    )
    mentions = materialize(
        mentions.withColumn(
            "value",
            dispatch_by_entity_type(
                kind, lambda entity_type: entity_type.value(mention)
            ),
        )
    )
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), secret)

    replacement = dispatch_by_entity_type(
        kind, lambda entity_type: entity_type.write(F.col("surrogate"), mention)
    ).alias("written")
    ordered_replacements = F.sort_array(F.collect_list(F.struct("place", replacement)))[
        "written"
    ].alias(replacements_col)
    mapped_mentions = look_up(mentions, surrogates, "kind", "value", hot_keys=True)
    segments = F.zip_with(
        F.split(text, F.col(pattern_col)),
        replacements_col,
        lambda a, b: F.concat_ws("", a, b),
    )
    rewritten = pii_docs.join(
        mapped_mentions.groupBy(row_id_col).agg(ordered_replacements), row_id_col
    ).withColumns(
        {"text": F.array_join(segments, ""), "n_replaced": F.size(replacements_col)}
    )
    unchanged = docs.filter(~has_mention(text)).withColumn("n_replaced", F.lit(0))
    return unchanged.union(rewritten.drop(row_id_col, pattern_col, replacements_col))


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Add a unique ``surrogate`` to distinct rows of ``kind`` and ``value``.

    Surrogates are generated deterministically from the secret and the entity. A candidate is
    regenerated if it collides with a real value in the corpus or another entity's surrogate; ties
    go to the lower value. Short names and addresses get longer as their value space fills up.
    There are too few given names to avoid the real ones, so they are permuted instead, which is
    also collision-free.
    """
    entities = materialize(entities)
    kind = F.col("kind")
    value = F.col("value")
    given_name_map = F.str_to_map(
        F.lit(",".join(map(":".join, build_given_name_mapping(secret).items())))
    )
    assigned = entities.filter(kind == GIVEN_NAME).withColumn(
        "surrogate", given_name_map[value]
    )
    pending = entities.filter(kind != GIVEN_NAME)
    real_values = entities.select(value.alias("surrogate"))
    # Real and already assigned values have a null ``value``, so they rank ahead of new candidates.
    rank = F.row_number().over(Window.partitionBy("surrogate").orderBy(value, kind))
    is_accepted = (rank == 1) & ~F.col("surrogate").isin(ALL_GIVEN_NAMES)
    for attempt in range(MAX_ATTEMPTS):
        candidates = _generate_surrogates(pending, secret, attempt).unionByName(
            real_values.union(assigned.select("surrogate")), allowMissingColumns=True
        )
        checked = materialize(
            candidates.withColumn("won", is_accepted).filter(value.isNotNull())
        )
        assigned = assigned.union(checked.filter("won").drop("won"))
        pending = checked.filter(~F.col("won")).select(kind, value)
        if pending.isEmpty():
            return assigned
    raise DataQualityError(
        f"the corpus uses up nearly all values of a {pending.first().kind}"
    )


def _generate_surrogates(entities: DataFrame, secret: str, attempt: int) -> DataFrame:
    hash_input = F.concat_ws("\0", F.lit(secret), "kind", "value", F.lit(attempt))
    seeded = add_columns_with_pushdown_barrier(entities, seed=F.sha2(hash_input, 256))
    surrogate = dispatch_by_entity_type(
        F.col("kind"),
        lambda entity_type: entity_type.draw(
            F.col("value"), F.col("seed"), attempt // 2
        ),
    )
    return seeded.select("kind", "value", surrogate.alias("surrogate"))
