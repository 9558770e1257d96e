"""Case-insensitive, accent-sensitive matching of category keywords in text.

Keywords match as literal substrings, so 'IT' is found in 'audit'. Null text and empty keywords
never match. A small keyword table is compiled into the query plan's expressions, which avoids a
shuffle. A table over ``spark.pursewatch.maxCompiledKeywords`` is matched with a join instead.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pursewatch.functions.text import WORD_CHARACTERS, fold_case, sql_string_literal
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup

COMPILED_KEYWORDS_SETTING = "spark.pursewatch.maxCompiledKeywords"
DEFAULT_COMPILED_KEYWORDS = 1_000

_KEYWORDS_PER_PATTERN = 32
_PREFILTER_LENGTH = 5
_PREFIX_LENGTHS = (1, 2, 4, 8)

# Java lookbehind steps by whole code points only if the pattern contains a non-BMP character.
_WORD_START = f"(?<![{WORD_CHARACTERS}\N{DESERET SMALL LETTER LONG I}])"
_WORD_END = f"(?![{WORD_CHARACTERS}])"


def with_first_match(
    df: DataFrame,
    keywords: DataFrame,
    texts: Sequence[Column],
    whole_words: bool = False,
) -> DataFrame:
    """Add ``keyword_place`` and ``keyword_category``, which are null if no keyword matches.

    ``keyword_place`` is the 1-based position of the first of ``texts`` that contains a keyword.
    The category comes from that text's match with the lowest priority value, with ties broken by
    category name. With ``whole_words``, a match must not be adjacent to a letter or digit.
    """
    folded = {f"_text_{pos}": fold_case(text) for pos, text in enumerate(texts, 1)}
    search_df = df.withColumns(folded)
    search_terms = _normalise_keywords(keywords)
    rules = _collect_if_small(search_terms)
    if rules:
        branches = [
            (
                _contains_any_sql(text, group, whole_words),
                str(pos),
                sql_string_literal(group[0].category),
            )
            for pos, text in enumerate(folded, 1)
            for group in _group_rules_by_rank(rules)
        ]
    else:
        match_cols = {f"_best{text}": text for text in folded}
        agg_sql = "min(struct(priority, category)).category"
        search_df = _join_keyword_matches(
            search_df, search_terms, match_cols, agg_sql, whole_words
        )
        branches = [
            (f"{name} IS NOT NULL", str(pos), name)
            for pos, name in enumerate(match_cols, 1)
        ]
    conditions, positions, categories = zip(*branches, strict=True)
    when_clauses = " ".join(
        f"WHEN {condition} THEN {i}" for i, condition in enumerate(conditions)
    )
    return search_df.selectExpr("*", f"CASE {when_clauses} END AS _outcome").selectExpr(
        f"* EXCEPT (_outcome, {', '.join(search_df.columns[len(df.columns) :])})",
        f"get(array({', '.join(positions)}), _outcome) AS keyword_place",
        f"get(array({', '.join(categories)}), _outcome) AS keyword_category",
    )


def with_keyword_lists(
    df: DataFrame, keywords: DataFrame, texts: Mapping[str, Column]
) -> DataFrame:
    """Add a column per key of ``texts``, listing the distinct keywords found in that text."""
    folded = {name: f"_text_{name}" for name in texts}
    search_df = df.withColumns(
        {folded[name]: fold_case(text) for name, text in texts.items()}
    )
    search_terms = _normalise_keywords(keywords)
    rules = _collect_if_small(search_terms)
    if rules:
        matches = {
            name: _find_matching_keywords(text, rules) for name, text in folded.items()
        }
    else:
        search_df = _join_keyword_matches(
            search_df, search_terms, folded, "collect_set(keyword)", whole_words=False
        )
        matches = {name: F.coalesce(name, F.array()) for name in texts}
    return search_df.withColumns(matches).drop(*folded.values())


def _normalise_keywords(keywords: DataFrame) -> DataFrame:
    non_empty = keywords.filter("keyword != ''")
    return non_empty.select(
        "priority", "category", fold_case("keyword").alias("needle"), "keyword"
    )


def _collect_if_small(search_terms: DataFrame) -> list[Row] | None:
    """Collect all rows in rank order, or return None if there are too many to inline in a plan."""
    conf = search_terms.sparkSession.conf
    limit = int(conf.get(COMPILED_KEYWORDS_SETTING, str(DEFAULT_COMPILED_KEYWORDS)))
    rules = search_terms.take(limit + 1)
    return sorted(rules) if len(rules) <= limit else None


def _group_rules_by_rank(rules: Sequence[Row]) -> Iterator[list[Row]]:
    """Yield rules with the same priority and category, in groups small enough for one regex."""
    for _, same_rank_rules in groupby(
        rules, lambda rule: (rule.priority, rule.category)
    ):
        while group := list(islice(same_rank_rules, _KEYWORDS_PER_PATTERN)):
            yield group


def _contains_any_sql(
    text_col: str, rules: Sequence[Row], whole_words: bool = False
) -> str:
    """Build a SQL predicate that checks whether ``text_col`` contains any keyword in ``rules``.

    Java's regex engine would try every alternative at every position. To avoid that, the pattern
    prefilters on possible keyword prefixes and uses a lookbehind to try alternatives only there.
    """
    terms = sorted({rule.needle for rule in rules})
    prefix_chars = list(
        zip(*(term[:_PREFILTER_LENGTH] for term in terms), strict=False)
    )
    prefilter = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in prefix_chars
    )
    start, end = (_WORD_START, _WORD_END) if whole_words else ("", "")
    alternation = f"{start}(?:{'|'.join(map(re.escape, terms))}){end}"
    pattern = f"(?s){prefilter}(?<=(?={alternation}){'.' * len(prefix_chars)})"
    return f"{text_col} RLIKE {sql_string_literal(pattern)}"


def _find_matching_keywords(text_col: str, rules: Sequence[Row]) -> Column:
    """Build an array of matching keywords, checking each only if its group's regex matches."""
    group_exprs = []
    for group in _group_rules_by_rank(rules):
        keywords = ", ".join(sql_string_literal(rule.keyword) for rule in group)
        terms = ", ".join(sql_string_literal(rule.needle) for rule in group)
        matches = f"filter(array({keywords}), (_, place) -> contains({text_col}, array({terms})[place]))"
        group_exprs.append(
            f"IF({_contains_any_sql(text_col, group)}, {matches}, array())"
        )
    return F.expr(f"array_distinct(concat({', '.join(group_exprs)}))")


def _join_keyword_matches(
    df: DataFrame,
    search_terms: DataFrame,
    texts: Mapping[str, str],
    agg_sql: str,
    whole_words: bool,
) -> DataFrame:
    """Add a column per key of ``texts``, aggregating that text's matches with ``agg_sql``."""
    distinct_texts = df.select(
        F.explode(F.array(*texts.values())).alias("haystack")
    ).distinct()
    matches = aggregate(
        _find_occurrences(distinct_texts, search_terms, whole_words),
        ["haystack"],
        found=agg_sql,
    )
    for name, text_col in texts.items():
        df = join_lookup(df, matches.toDF(text_col, name), [text_col], "left")
    return df


def _find_occurrences(
    texts: DataFrame, search_terms: DataFrame, whole_words: bool
) -> DataFrame:
    """Join each text position to candidate keywords by prefix, then filter to full matches."""
    prefix_length = (
        f"array_max(filter(array{_PREFIX_LENGTHS}, size -> size <= length(needle)))"
    )
    prefixes = search_terms.distinct().selectExpr(
        "*", f"left(needle, {prefix_length}) AS anchor"
    )
    ngrams_sql = ", ".join(
        f"substr(haystack, place, {size})" for size in _PREFIX_LENGTHS
    )
    ngrams = (
        texts.filter("haystack != ''")
        .selectExpr("*", "explode(sequence(1, length(haystack))) AS place")
        .selectExpr("*", f"explode(array_distinct(array({ngrams_sql}))) AS anchor")
    )
    matches = join_lookup(ngrams, prefixes, ["anchor"]).filter(
        "substr(haystack, place, length(needle)) = needle"
    )
    if not whole_words:
        return matches
    adjacent_chars = F.expr(
        "substr(' ' || haystack, place, 1) || substr(haystack, place + length(needle), 1)"
    )
    return matches.filter(~adjacent_chars.rlike(f"[{WORD_CHARACTERS}]"))
