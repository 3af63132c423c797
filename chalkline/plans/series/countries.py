"""Extract countries from series titles using only the catalog, with no reference country list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.text import extract_pattern, folded
from chalkline.jobs import job
from chalkline.operators.joins import enrich, keep_matching, look_up
from chalkline.operators.reshape import union_all
from chalkline.operators.spelling import find_similar_names
from chalkline.runtime import materialize
from chalkline.sources.inputs import read_input

# Normalized titles known to end in a country, and annotations that may follow the country.
_COUNTRY_SUFFIX_PATTERN = (
    r"\A(?:gross domestic product|employment to population rate)\b.* for (.+)\z"
)
_DISCONTINUED_PATTERN = r"(?i)\(\s*discontinued[^)]*\)"
_ARTICLE_PATTERN = r"\bthe "
# A title template must occur with this many known countries before it can extract unknown ones.
_MIN_COUNTRIES_PER_TEMPLATE = 2
# Fuzzy match tolerance: spellings of the same country may differ by one edit per this many letters.
_LETTERS_PER_EDIT = 3


def find_countries(catalog: DataFrame) -> DataFrame:
    """Return each series' title ``mention``, canonical ``country`` and ``found_by`` method."""
    text = F.regexp_replace(
        folded(F.regexp_replace("title", _DISCONTINUED_PATTERN, "")),
        _ARTICLE_PATTERN,
        "",
    )
    suffix = extract_pattern(F.col("text"), _COUNTRY_SUFFIX_PATTERN)
    titles = materialize(
        catalog.select("id", text.alias("text")).withColumn("mention", suffix)
    )
    prefix = F.left("text", F.length("text") - F.length("mention"))
    suffix_matches = titles.dropna(subset="mention").select(
        "id", "mention", F.concat(prefix, F.lit("*")).alias("wording")
    )
    fallback_matches = _find_fallback_mentions(
        titles.filter(F.col("mention").isNull()), suffix_matches
    )
    mentions = materialize(
        union_all(
            suffix_matches.withColumn("found_by", F.lit("ending")), fallback_matches
        )
    )

    resolved = enrich(mentions, _find_misspellings(mentions), "mention", hot_keys=True)
    return enrich(catalog.select("id", "title"), resolved, "id").select(
        "id",
        "title",
        "mention",
        F.coalesce("country", "mention").alias("country"),
        "found_by",
    )


@job
def title_country_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country from every series title, regardless of position or spelling.

    GDP and employment titles end in their country (``found_by`` is ``ending``). Those names are
    then matched anywhere in the remaining titles (``name``), and the surrounding title templates
    identify countries that appear in no other title (``wording``). ``mention`` is the name
    normalized for case, accents, punctuation and articles; ``country`` also resolves misspellings
    and is the join key for matching series. All three are null for a title without a country.
    """
    return find_countries(read_input(spark, data_dir, "series_catalog"))


def _find_fallback_mentions(titles: DataFrame, suffix_matches: DataFrame) -> DataFrame:
    """Return the best word span per title that matches a known name or fits a known template."""
    titles = titles.select("id", F.split("text", " ").alias("words"))
    name_spans = materialize(
        _match_spans_by_name(titles, suffix_matches.select("mention").distinct())
    )
    name_matches = _add_mention_and_template(
        _select_best_span_per_title(name_spans, F.col("n_words"), F.col("start")),
        titles,
    )
    templates = (
        union_all(name_matches, suffix_matches)
        .groupBy("wording")
        .agg(F.count_distinct("mention").alias("support"))
        .filter(
            (F.col("support") >= _MIN_COUNTRIES_PER_TEMPLATE)
            & (F.col("wording") != "*")
        )
    )
    candidate_spans = (
        union_all(
            name_spans.withColumn("known", F.lit(True)),
            _match_spans_by_template(titles, templates),
        )
        .groupBy("id", "start", "n_words")
        .agg(F.max("support").alias("support"), F.max("known").alias("known"))
        .withColumn("found_by", F.when(F.col("known"), "name").otherwise("wording"))
    )
    ranking = [F.col(name) for name in ("support", "known", "n_words", "start")]
    best_matches = _add_mention_and_template(
        _select_best_span_per_title(candidate_spans, *ranking), titles
    )
    return best_matches.select("id", "mention", "wording", "found_by")


def _match_spans_by_name(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Find spans equal to a known name, pruning candidates by the name's first word and length."""
    name_words = F.split("mention", " ")
    first_words = names.select(
        name_words[0].alias("word"), F.array_size(name_words).alias("n_words")
    ).distinct()
    candidates = look_up(_explode_words(titles), first_words, "word", hot_keys=True)
    candidates = candidates.groupBy("id").agg(
        F.collect_list(F.struct("start", "n_words")).alias("runs")
    )
    spans = look_up(candidates, titles, "id").select("id", "words", F.inline("runs"))
    spans = spans.select("id", "start", "n_words", _mention_text().alias("mention"))
    return keep_matching(spans, names, "mention", hot_keys=True).drop("mention")


def _match_spans_by_template(titles: DataFrame, templates: DataFrame) -> DataFrame:
    """Find spans that fit a template by joining on hashes of all preceding and following words."""

    def hash_words(words: Column) -> Column:
        hashes = F.transform(words, lambda word, index: F.xxhash64(index + 1, word))
        return F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    def cumulative_hash(position_col: str) -> Column:
        preceding_window = (
            Window.partitionBy("id")
            .orderBy(position_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(
            F.bit_xor(F.xxhash64(position_col, "word")).over(preceding_window)
        )

    words = F.split("wording", " ")
    wildcard_pos = F.array_position(words, "*").cast("int")
    prefix = F.slice(words, 1, wildcard_pos - 1)
    suffix = F.slice(words, wildcard_pos + 1, F.array_size(words))
    context_hashes = {
        "before": hash_words(prefix),
        "after": hash_words(F.reverse(suffix)),
    }
    templates = materialize(templates.withColumns(context_hashes).drop("wording"))
    context_hashes = {
        "before": cumulative_hash("start"),
        "after": cumulative_hash("from_end"),
    }
    boundaries = _explode_words(titles).withColumns(context_hashes)
    span_starts = keep_matching(
        boundaries.select("id", "start", "before"), templates, "before", hot_keys=True
    )
    span_ends = boundaries.select("id", F.col("start").alias("last"), "after")
    spans = span_starts.join(
        keep_matching(span_ends, templates, "after", hot_keys=True), "id"
    )
    spans = spans.withColumn("n_words", F.col("last") - F.col("start") + 1).filter(
        "n_words > 0"
    )
    return look_up(spans, templates, "before", "after").select(
        "id", "start", "n_words", "support"
    )


def _explode_words(titles: DataFrame) -> DataFrame:
    """Explode titles to one row per ``word``, with 1-based positions ``start`` and ``from_end``."""
    words = titles.select("id", F.array_size("words").alias("size"), "words")
    words = words.select("id", "size", F.posexplode("words").alias("at", "word"))
    return words.withColumns(
        {"start": F.col("at") + 1, "from_end": F.col("size") - F.col("at")}
    )


def _mention_text() -> Column:
    return F.array_join(F.slice("words", F.col("start"), F.col("n_words")), " ")


def _add_mention_and_template(spans: DataFrame, titles: DataFrame) -> DataFrame:
    """Given one span per title, add its ``mention`` and the ``wording`` with ``*`` in its place."""
    words, start = F.col("words"), F.col("start")
    suffix = F.slice(words, start + F.col("n_words"), F.array_size(words))
    template = F.concat_ws(" ", F.slice(words, 1, start - 1), F.lit("*"), suffix)
    return look_up(spans, titles, "id").withColumns(
        {"mention": _mention_text(), "wording": template}
    )


def _select_best_span_per_title(spans: DataFrame, *ranking: Column) -> DataFrame:
    best_span = F.max_by(F.struct(*spans.columns), F.struct(*ranking))
    return spans.groupBy("id").agg(best_span.alias("best")).select("best.*")


def _find_misspellings(mentions: DataFrame) -> DataFrame:
    """Map less common spellings of a name to the canonical ``country``.

    Distinct countries with similar names both publish the standard series, so they share templates.
    Two spellings of one country split its series between them, so they share at most one template.
    """
    mention_templates = mentions.select("mention", "wording").distinct()
    template_counts = mention_templates.groupBy("mention").agg(
        F.count("*").alias("n_wordings")
    )
    pairs = find_similar_names(
        template_counts.select("mention"),
        template_counts.select("mention").toDF("country"),
    )
    pairs = look_up(
        look_up(pairs, template_counts, "mention"),
        template_counts.toDF("country", "n_other"),
        "country",
    )
    count_diff = F.col("n_other") - F.col("n_wordings")
    is_less_common = (count_diff > 0) | (
        (count_diff == 0) & (F.col("country") < F.col("mention"))
    )
    pairs = materialize(
        pairs.filter(
            is_less_common
            & (F.col("distance") * _LETTERS_PER_EDIT < F.length("country"))
        )
    )
    distinct_countries = (
        look_up(pairs, mention_templates, "mention")
        .join(mention_templates.toDF("country", "wording"), ["country", "wording"])
        .groupBy("mention", "country")
        .count()
        .filter(F.col("count") > 1)
    )
    closest_country = F.min_by(
        "country", F.struct("distance", -F.col("n_other"), "country")
    )
    variants = pairs.join(distinct_countries, ["mention", "country"], "left_anti")
    return variants.groupBy("mention").agg(closest_country.alias("country"))
