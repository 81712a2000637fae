"""Rejecting documents whose statistics are far from those usual for their language and source. It is all SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.functions.columns import let
from claimstrata.llm.documents import repartition_if_small, with_struct_fields
from claimstrata.llm.outliers import fit_robust_estimates, squared_distance
from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.sources.scratch import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 8
# The transformed statistics, each with the spread that even sound texts show. Roots even out the variance of shares.
_FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.06,
    "sqrt(n_symbols / (word_chars + 1))": 0.03,
    "sqrt(n_capitals / (word_chars + 1))": 0.06,
    "sqrt(n_dup_lines / (n_lines + 1))": 0.15,
    "sqrt(n_repeat_words / (n_words + 1))": 0.15,
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` of each whole text, in place of columns with their names. They are 0 for a null text.

    Words lie between ASCII white space, and `word_chars` counts their code points. `n_lines` counts the lines
    that have a word, and `n_dup_lines` those equal to an earlier one. `n_repeat_words` counts the words in any
    run of eight that the text holds more than once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def describe(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(
                F.size(words) > _WINDOW_WORDS,
                let(_word_ngrams(words), _count_repeated_words),
            ).otherwise(0),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    all_words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return with_struct_fields(
        docs,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: describe(words, lines)),
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_distance: float = 6.0,
    min_rows: int = 30,
) -> DataFrame:
    """Per row: `doc_id`, the `STATISTICS`, whether the fixed rules fail it, its `distance`, and whether it is `kept`.

    `base_failed` marks texts under `min_words`, as null and empty ones are, or with over `max_repeat_percent` of
    their words in repeats. All others, repeated rows too, shape a robust estimate for their `lang` and `source`,
    and are kept if they lie within `max_distance` of it. Null is a language or source like any other. A source
    with fewer than `min_rows` such texts in a language is judged by the whole language. If that has too few as
    well, the distance is null and the text is kept. Further columns are ignored, and no rows give no rows.
    """
    n_words = F.col("n_words")
    described = text_statistics(
        repartition_if_small(docs).select("doc_id", "lang", "source", "text")
    ).drop("text")
    table = materialize(described, "statistics").withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
            "vector": F.array(*map(F.expr, _FEATURES)),
            "source_stratum": F.to_json(
                F.struct("lang", "source", F.lit("source").alias("level"))
            ),
            "language_stratum": F.to_json(
                F.struct("lang", F.lit("language").alias("level"))
            ),
        }
    )
    strata = ("source_stratum", "language_stratum")
    points = table.filter(~F.col("base_failed")).select(
        F.explode(F.array(*strata)).alias("stratum"), "vector"
    )
    estimates = fit_robust_estimates(
        points, list(_FEATURES.values()), min_rows=min_rows
    )

    hot = HotKeys(table, *([stratum] for stratum in strata))
    for stratum in strata:
        estimate = F.struct("centre", "precision").alias(f"{stratum}_estimate")
        table = lookup_join(
            table,
            estimates.select(F.col("stratum").alias(stratum), estimate),
            [stratum],
            hot=hot,
        )
    table = table.withColumn(
        "estimate", F.coalesce(*(f"{stratum}_estimate" for stratum in strata))
    )
    table = table.withColumn(
        "distance", F.sqrt(squared_distance(len(_FEATURES), "estimate."))
    )
    kept = ~F.col("base_failed") & (F.zeroifnull("distance") <= max_distance)
    return table.select(
        "doc_id", *STATISTICS, "base_failed", "distance", kept.alias("kept")
    )


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
    )


def _count_repeated_words(windows: Column) -> Column:
    """How many words the repeated windows cover. Only a text that has some is sorted to find them."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, at - 1)["window"], F.get(ordered, at + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, words: total + words)

    entries = F.transform(
        windows, lambda window, at: F.struct(window.alias("window"), at.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats, let(let(F.sort_array(entries), repeated_starts), covered)
    ).otherwise(0)
