"""Detect licenses by sentence matching (German, Manabe and Inoue, ASE 2010).

Each sentence with a licensing keyword is normalized and mapped to the IDs of the patterns it
matches. Ordered rules then rewrite ID sequences into licenses. The scan is a single projection of
built-in functions, with no shuffle, join or Python UDF.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pursewatch.llm.license_rules import COMMON_LICENSES, TERMS, LicenseRuleSet

UNKNOWN = "unknown"

# Split on terminal punctuation (except in 'v.' for version) or on a line with no letters or digits.
_SENTENCE_END_PATTERN = r"[.!?;](?<!\b[vV]\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_UNKNOWN_TERMS_PATTERN = (
    r" licensed | license (?:identifier|agreement) | under (?:\S+ ){0,8}license "
)


def scan(docs: DataFrame, book: LicenseRuleSet = COMMON_LICENSES) -> DataFrame:
    """Add matched ``sentence_ids``, detected ``licenses`` and their most restrictive ``terms``.

    Both arrays are in text order, and ``licenses`` is deduplicated. A licensing sentence that
    matches no pattern in the rule set gets the ID 'unknown'. ``terms`` is 'unknown' if there are
    sentence IDs but no license matches, and 'none' if there are no sentence IDs, as for null or
    empty text. Rows are scanned independently.
    """
    return (
        docs.drop("sentence_ids", "licenses", "terms")
        .withColumn("sentence_ids", _match_sentence_ids(F.col("text"), book))
        .withColumn("licenses", _match_licenses(F.col("sentence_ids"), book))
        .withColumn(
            "terms",
            _resolve_strictest_terms(F.col("sentence_ids"), F.col("licenses"), book),
        )
    )


def _match_sentence_ids(text: Column, book: LicenseRuleSet) -> Column:
    def match_patterns(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(pattern), name)
            for name, pattern in book.sentences.items()
        )
        return F.array(
            *matches, F.when(sentence.rlike(_UNKNOWN_TERMS_PATTERN), UNKNOWN)
        )

    def prefer_known_matches(matches: Column) -> Column:
        return F.filter(
            F.array_compact(matches), lambda name, i: (name != UNKNOWN) | (i == 0)
        )

    candidates = F.filter(
        F.split(text, _SENTENCE_END_PATTERN), lambda sentence: sentence.rlike(book.cue)
    )
    matched_ids = F.transform(
        F.transform(F.transform(candidates, _normalise), match_patterns),
        prefer_known_matches,
    )
    return F.when(text.rlike(book.cue), F.flatten(matched_ids)).otherwise(F.array())


def _normalise(sentence: Column) -> Column:
    padded = F.concat(F.lit(" "), F.lower(sentence), F.lit(" "))
    without_dots = F.regexp_replace(padded, r"(?<!\d)\.|\.(?!\d)", " ")
    return F.regexp_replace(
        F.regexp_replace(without_dots, r"[^\p{L}\p{N}.]+", " "), "licenc", "licens"
    )


def _match_licenses(sentence_ids: Column, book: LicenseRuleSet) -> Column:
    """Serialize IDs as ``<a><b>``, rewrite rule matches to ``[license]`` and extract the names."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in book.rules:
        pattern = re.sub(r"\w+", r"(?:<\g<0>>)", rule.sequence).replace(" ", "")
        sequence = F.regexp_replace(sequence, pattern, f"[{rule.license}]")
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.+?)\]")))


def _resolve_strictest_terms(
    sentence_ids: Column, licenses: Column, book: LicenseRuleSet
) -> Column:
    sorted_rules = sorted(book.rules, key=lambda rule: TERMS.index(rule.terms))
    return F.coalesce(
        *(
            F.when(F.array_contains(licenses, rule.license), rule.terms)
            for rule in sorted_rules
        ),
        F.when(F.size(sentence_ids) > 0, UNKNOWN).otherwise("none"),
    )
