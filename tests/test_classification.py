import random
import re
from datetime import timedelta

import pytest

from pursewatch import schemas
from pursewatch.operators import rule_tuning, verdicts
from pursewatch.operators.categories import classify
from pursewatch.operators.keywords import COMPILED_KEYWORDS_SETTING
from pursewatch.plans import classification
from pursewatch.rules import RuleBook
from pursewatch.sources.tables import create_literal_table
from tests import awkward
from tests.builders import (
    NOON,
    append_rows,
    create_data_dir,
    create_ledger_df,
    assign_payment_ids,
    payment,
    rows,
)


@pytest.fixture(params=["compiled", "joined"])
def either_matcher(request, configure):
    if request.param == "joined":
        configure({COMPILED_KEYWORDS_SETTING: "0"})


def classify_descriptions(spark, descriptions, keywords, **options) -> dict:
    payments = create_ledger_df(
        spark, [payment(description=text) for text in descriptions]
    )
    rules = create_literal_table(spark, keywords, schemas.KEYWORDS_SCHEMA)
    return dict(
        rows(classify(payments, None, rules, **options), "description", "category")
    )


def test_built_in_rules_use_first_matching_tier(spark, either_matcher):
    cases = [
        ("HMRC", "Desktop Services", "Hotel stay", "IT", 0),
        ("HMRC", "desktop services", "Hotel stay", "Operations", 1),
        ("DfT", "Desktop Services", "Misc", "Uncategorised", 3),
        ("DfT", "TA Cost AUC – Non SRN", None, "Construction", 0),
        ("DfT", "Legal fees", "Stationery", "Administrative", 1),
        ("DfT", "Legal fees", "Misc", "Legal", 2),
        ("DfT", None, "Audit fee", "IT", 1),
        ("DfT", "", "Staff training", "Operations", 1),
        ("DfT", "", "Invoice paid", "Grants", 1),
        ("DfT", "", "Legal software", "IT", 1),
        ("DfT", "", "z " * 3000 + "barrister", "Legal", 1),
        ("DfT", None, None, "Uncategorised", 3),
    ]
    payments = create_ledger_df(
        spark,
        [
            payment(department=case[0], expense_type=case[1], description=case[2])
            for case in cases
        ],
    )
    rules = RuleBook.built_in(spark)
    classified_df = classify(payments, rules.lookup, rules.keywords)
    assert rows(classified_df, "payment_id", "category", "tier") == [
        (payment_id, *case[3:]) for payment_id, case in enumerate(cases, start=1)
    ]
    assert classify(classified_df, None, rules.keywords).filter("tier = 0").isEmpty()


def test_built_in_rules_pass_validation(spark):
    rules = RuleBook.built_in(spark)
    assert rules.problems().isEmpty()
    assert (rules.keywords.count(), rules.lookup.count()) == (164, 60)


def test_keywords_are_literal_and_ignore_case_but_not_accents(spark, either_matcher):
    keywords = [
        (".net", "Dot", 1),
        ("fees (misc)", "Fees", 1),
        ("façade", "Walls", 1),
        ("", "Empty", 0),
        ("ΟΔΟΣ", "Roads", 1),
        ("a\\b\t[c]", "Marks", 1),
        ("tie", "B", 2),
        ("tie", "A", 2),
        ("o'clock ${x}", "Clerk's", 1),
        ("^&&]", "Signs", 1),
    ]
    expected = {
        "ASP.NET": "Dot",
        "planet": "Uncategorised",
        "FEES (MISC)": "Fees",
        "FAÇADE": "Walls",
        "facade": "Uncategorised",
        "οδοστρωμα": "Roads",
        "A\\B\t[C]": "Marks",
        "tie": "A",
        "five O'Clock ${x}": "Clerk's",
        "a^&&]": "Signs",
        "": "Uncategorised",
    }
    assert classify_descriptions(spark, expected, keywords) == expected


def test_whole_word_matching_rejects_adjacent_letters_and_digits(spark, either_matcher):
    expected = dict.fromkeys(
        ["it", "it-desk", "audit of IT", "my_it", "a\nit\n", "c++ kit"], "IT"
    )
    expected |= dict.fromkeys(
        ["audit", "it2", "éit", "東it", "𠀀it", "c++11"], "Uncategorised"
    )
    keywords = [("IT", "IT", 1), ("C++", "IT", 1)]
    assert (
        classify_descriptions(spark, expected, keywords, whole_words=True) == expected
    )


@pytest.mark.parametrize("most_compiled", ["1000", "3000"])
def test_large_keyword_set_preserves_priorities(spark, configure, most_compiled):
    configure({COMPILED_KEYWORDS_SETTING: most_compiled})
    keywords = [(f"code{n}x", f"Category {n % 3}", n % 3) for n in range(3000)]
    expected = {"code2999x": "Category 2", "code2999x code2997x": "Category 0"}
    assert (
        classify_descriptions(spark, expected, keywords, whole_words=True) == expected
    )


@pytest.mark.parametrize("whole_words", [False, True])
def test_keyword_matching_agrees_with_regex_on_random_text(
    spark, either_matcher, whole_words
):
    rng = random.Random(4)

    def generate_text(min_length, max_length):
        return "".join(
            rng.choices("aAbÉé1+. \n🚧𐐀𐐨", k=rng.randint(min_length, max_length))
        )

    def contains_keyword(description, keyword):
        start, end = (r"(?<!\w)", r"(?!\w)") if whole_words else ("", "")
        return re.search(start + re.escape(keyword.lower()) + end, description.lower())

    keywords = [
        (generate_text(1 + n // 3 % 3, 4), f"Category {n // 3}", n // 3)
        for n in range(30)
    ]
    expected = {
        description: min(
            (
                category
                for keyword, category, _ in keywords
                if contains_keyword(description, keyword)
            ),
            default="Uncategorised",
        )
        for description in (generate_text(0, 12) for _ in range(3000))
    }
    assert (
        classify_descriptions(spark, expected, keywords, whole_words=whole_words)
        == expected
    )


def test_empty_keyword_table_matches_nothing(spark):
    assert classify_descriptions(spark, ["cloud"], []) == {"cloud": "Uncategorised"}


def test_compiled_and_join_matchers_report_same_keyword_effectiveness(spark, configure):
    texts = awkward.TEXTS
    payments = create_ledger_df(
        spark, [payment(description=a, expense_type=b) for a in texts for b in texts]
    )
    keywords = create_literal_table(spark, awkward.KEYWORDS, schemas.KEYWORDS_SCHEMA)

    def collect_effectiveness():
        return rows(
            rule_tuning.keyword_effectiveness(
                classify(payments, None, keywords), keywords
            )
        )

    compiled_rows = collect_effectiveness()
    configure({COMPILED_KEYWORDS_SETTING: "0"})
    assert collect_effectiveness() == compiled_rows


def test_rule_edits_are_stored_and_idempotent(spark, tmp_path):
    edits = [
        (2, "HMRC", "Desks", None, NOON),
        (1, "HMRC", "Desks", "IT", NOON),
        (4, "HMRC", "Sundry", "IT", NOON - timedelta(days=1)),
        (3, "HMRC", "Sundry", "Legal", NOON),
    ]
    payments = assign_payment_ids(
        [payment(expense_type="Desks", description="cloud"), payment()]
    )
    data_dir = create_data_dir(tmp_path / "data", payments=payments, rule_edits=edits)
    classification.apply_rule_edits(spark, data_dir, str(tmp_path))
    rules = spark.read.parquet(str(tmp_path / "rules"))
    reapplied_df = rule_tuning.apply_edits(
        rules, create_literal_table(spark, edits, schemas.RULE_EDITS_SCHEMA)
    )
    assert rows(rules) == rows(reapplied_df) == [("HMRC", "Sundry", "Legal")]
    reclassified_df = spark.read.parquet(str(tmp_path / "reclassified"))
    assert rows(reclassified_df, "payment_id", "category", "tier") == [
        (1, "IT", 1),
        (2, "Legal", 0),
    ]


def test_review_overrides_are_upserted_across_runs(spark, tmp_path):
    data_path = tmp_path / "data"
    payments = assign_payment_ids([payment(description="cloud"), payment()])
    data_dir = create_data_dir(
        data_path, payments=payments, category_reviews=[(1, 1, "Legal", NOON)]
    )

    def run_merge():
        return rows(
            classification.merge_review_overrides(spark, data_dir, str(tmp_path))
        )

    expected = [(1, "Legal", "review", True), (2, "Uncategorised", "none", False)]
    assert run_merge() == run_merge() == expected
    append_rows(
        data_path,
        "category_reviews",
        [(2, 1, "IT", NOON), (3, 1, None, NOON), (4, 9, "IT", NOON)],
    )
    append_rows(
        data_path,
        "payments",
        assign_payment_ids([payment(description="legal")], first_id=3),
    )
    assert run_merge() == [
        (1, "IT", "review", False),
        (2, "Uncategorised", "none", False),
        (3, "Legal", "rule", False),
    ]


def test_suggests_keyword_when_enough_reviews_agree(spark):
    texts = ["Kerb laying"] * 4 + ["KERB kerb cloud", "Kerb", "Sundry"]
    payments = create_ledger_df(spark, [payment(description=text) for text in texts])
    keywords = create_literal_table(
        spark, [("cloud", "IT", 1)], schemas.KEYWORDS_SCHEMA
    )
    labels = {1: "Roads", 2: "Roads", 3: "Roads", 4: "Roads", 5: "IT", 7: "Legal"}
    reviews = create_literal_table(
        spark,
        [(payment_id, payment_id, label, NOON) for payment_id, label in labels.items()],
        schemas.REVIEWS_SCHEMA,
    )
    suggestions_df = verdicts.suggest_keywords(
        classify(payments, None, keywords), reviews
    )
    assert rows(suggestions_df) == [("kerb", "Roads", 5, 4, 5, 500)]
