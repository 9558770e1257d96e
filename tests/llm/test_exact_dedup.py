import random

from pursewatch.llm import exact_dedup, jobs
from tests.builders import assert_same_rows, rows
from tests.llm.made_up import create_documents_df, generate_text, run_sql


def get_equivalence_classes(pairs) -> set[frozenset]:
    members_by_label: dict = {}
    for member, label in pairs:
        members_by_label.setdefault(label, set()).add(member)
    return set(map(frozenset, members_by_label.values()))


def get_dedup_keys(docs_df, **options) -> list[tuple]:
    keys_df = exact_dedup.assign_content_ids(docs_df, **options).select(
        "document.doc_id", "level", "name"
    )
    return [
        (doc_id, (level, content_id)) for doc_id, level, content_id in rows(keys_df)
    ]


def test_job_matches_reference_sql(spark, samples):
    actual = jobs.exact_copy_groups(spark, str(samples / "sf0.01")).collect()
    assert_same_rows(
        actual, run_sql(samples / "sf0.01", jobs.get_reference_sql("exact_copy_groups"))
    )


def test_content_ids_match_only_for_identical_texts_despite_hash_collisions(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("a\0é", k=rng.randrange(7))) for _ in range(400)]
    texts += ["abcdabcd", "cdabcdab", "abcd", "abcdabcdabcd"]
    dedup_keys = get_dedup_keys(
        create_documents_df(spark, texts), block_bytes=2, shelves=1
    )
    assert get_equivalence_classes(dedup_keys) == get_equivalence_classes(
        enumerate(texts)
    )


def test_content_ids_are_independent_of_partitioning_and_skew_handling(
    spark, monkeypatch
):
    texts = [generate_text("hot", 8)] * 900 + [
        generate_text(seed % 300, 8) for seed in range(400)
    ]
    docs_df = create_documents_df(spark, texts)
    keys_with_skew_handling = get_dedup_keys(docs_df, block_bytes=48)
    monkeypatch.setattr(exact_dedup, "_HARMLESS_COPIES", 10**9)
    assert (
        get_dedup_keys(docs_df.repartition(5), block_bytes=48)
        == keys_with_skew_handling
    )
    assert get_equivalence_classes(keys_with_skew_handling) == get_equivalence_classes(
        enumerate(texts)
    )


def test_texts_are_compared_verbatim_unless_caller_normalises(spark):
    docs_df = create_documents_df(spark, ["Text", "text", "text ", "text"])
    assert rows(exact_dedup.drop_exact_duplicates(docs_df), "doc_id") == [
        (0,),
        (2,),
        (3,),
    ]
    assert rows(exact_dedup.drop_exact_duplicates(docs_df, "trim(lower(text))")) == [
        (3, "text")
    ]
