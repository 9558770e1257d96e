"""Tests for the LLM integration. All models and responses are test doubles."""

import io
import json
import uuid
from dataclasses import dataclass
from pathlib import Path

import pytest

from pursewatch import schemas
from pursewatch.learning import model_tier
from pursewatch.learning.language_model import (
    API_KEY_ENV_VAR,
    MODEL_CONFIG_KEY,
    PARALLEL_REQUESTS_CONFIG_KEY,
    URL_CONFIG_KEY,
    ModelUnavailable,
    query_with_retries,
    get_configured_model,
)
from pursewatch.learning.model_tier import classify_with_model
from pursewatch.plans import modelling, reporting
from pursewatch.primitives.shipping import register_module_by_value
from pursewatch.sources.tables import create_literal_table
from tests.builders import (
    RULE_TABLES,
    create_data_dir,
    create_ledger_df,
    assign_payment_ids,
    payment,
    rows,
)

register_module_by_value(__name__)


@dataclass
class StubModel:
    """Model stub that returns canned responses and writes one log file per queried text."""

    answers: dict
    log: Path
    name: str = "scripted"

    def reply(self, instructions, payload):
        texts = json.loads(payload)["payments"]
        (self.log / "menu.json").write_text(
            json.dumps(json.loads(payload)["categories"])
        )
        for text in texts.values():
            (self.log / f"{uuid.uuid4()}.asked").write_text(text)
        predictions = {
            text_id: self.answers.get(text) for text_id, text in texts.items()
        }
        return f"Here you are:\n```json\n{json.dumps(predictions)}\n```"


class CountingModel:
    name = "counting"

    def reply(self, instructions, payload):
        return f"{json.loads(payload)['overview']['total_transactions']} payments were made."


class FlakyModel:
    name = "flaky"

    def __init__(self, failures=1000):
        self.failures = failures

    def reply(self, instructions, payload):
        self.failures -= 1
        if self.failures >= 0:
            raise ConnectionError("try later")
        return " done\n"


@pytest.fixture
def keywords(spark):
    return create_literal_table(
        spark, RULE_TABLES["category_keywords"], schemas.KEYWORDS_SCHEMA
    )


def test_retries_failed_request_up_to_max_attempts():
    assert query_with_retries(FlakyModel(failures=2), "", "{}", pause=0) == "done"
    with pytest.raises(ModelUnavailable, match="try later"):
        query_with_retries(FlakyModel(failures=3), "", "{}", pause=0)


def test_sends_chat_request_to_configured_endpoint(spark, configure, monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "A briefing."}}]}')

    # The URL and API key are dummy values; no network connection is opened.
    configure(
        {
            MODEL_CONFIG_KEY: "some-model",
            URL_CONFIG_KEY: "https://models.invalid/chat/completions",
        }
    )
    monkeypatch.setenv(API_KEY_ENV_VAR, "not-a-real-key")
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert (
        query_with_retries(get_configured_model(spark), "Be brief.", "{}")
        == "A briefing."
    )
    (request,) = requests
    assert request.get_header("Authorization") == "Bearer not-a-real-key"
    body = json.loads(request.data)
    assert body["model"] == "some-model"
    assert [message["content"] for message in body["messages"]] == ["Be brief.", "{}"]


def test_queries_each_text_once_unless_response_is_invalid(spark, keywords, tmp_path):
    texts = ["Routers ref 1", "ROUTERS  ref 22", "Plea hearing", "Odds and ends", None]
    payments = create_ledger_df(
        spark, [payment(expense_type="", description=text) for text in texts]
    )
    responses = {
        "routers ref": "IT",
        "plea hearing": "Courts",
        "odds and ends": "Uncategorised",
    }

    def run_classification():
        model = StubModel(responses, tmp_path)
        result = rows(
            classify_with_model(payments, keywords, model, str(tmp_path / "answers"))
        )
        return result, sorted(file.read_text() for file in tmp_path.glob("*.asked"))

    result, queried_texts = run_classification()
    assert [row[1:] for row in result] == [
        ("IT", "scripted"),
        ("IT", "scripted"),
        ("Uncategorised", None),
        ("Uncategorised", "scripted"),
        ("Uncategorised", None),
    ]
    assert queried_texts == sorted(responses)
    responses["plea hearing"] = "Legal"
    result, queried_texts = run_classification()
    assert result[2] == (3, "Legal", "scripted")
    assert queried_texts == sorted([*responses, "plea hearing"])


def test_responses_are_cached_in_batches(
    spark, keywords, tmp_path, configure, monkeypatch
):
    configure({PARALLEL_REQUESTS_CONFIG_KEY: "1"})
    monkeypatch.setattr(model_tier, "REQUESTS_BETWEEN_SAVES", 1)
    texts = ["x" * length for length in range(1, 121)]
    payments = create_ledger_df(
        spark, [payment(expense_type="", description=text) for text in texts]
    )
    model = StubModel(dict.fromkeys(texts, "IT"), tmp_path)
    result = classify_with_model(payments, keywords, model, str(tmp_path / "answers"))
    assert rows(result, "category") == [("IT",)] * 120
    assert len(list(tmp_path.glob("*.asked"))) == 120
    assert len(list(tmp_path.glob("answers/*/_SUCCESS"))) == 3


def test_unreachable_model_leaves_payments_uncategorised(spark, keywords, tmp_path):
    result = classify_with_model(
        create_ledger_df(spark, [payment()]), keywords, FlakyModel(), str(tmp_path)
    )
    assert rows(result) == [(1, "Uncategorised", None)]


def test_no_category_is_assigned_or_cached_without_model(spark, tmp_path):
    payments = assign_payment_ids(
        [payment(description=text) for text in ("Clowd fees", "Misc", "Cloud")]
    )
    data_dir = create_data_dir(tmp_path / "data", payments=payments)
    result = modelling.language_model_category_tier(
        spark, data_dir, str(tmp_path / "out")
    )
    assert rows(result) == [(1, "Uncategorised", None), (2, "Uncategorised", None)]
    assert not (tmp_path / "out").exists()


def test_prompt_includes_all_keywords_and_keyword_change_invalidates_cache(
    spark, tmp_path
):
    keywords = [(f"word {i}", "IT", 1) for i in range(41)]
    keywords += [("word", f"Kind {i}", 2) for i in range(201)]
    model = StubModel({"misc": "IT"}, tmp_path)
    payments = create_ledger_df(spark, [payment(expense_type="")])

    def classify_and_count_queries():
        rules = create_literal_table(spark, keywords, schemas.KEYWORDS_SCHEMA)
        result = classify_with_model(payments, rules, model, str(tmp_path / "answers"))
        assert rows(result) == [(1, "IT", "scripted")]
        return len(list(tmp_path.glob("*.asked")))

    assert [classify_and_count_queries(), classify_and_count_queries()] == [1, 1]
    keywords_by_category = json.loads((tmp_path / "menu.json").read_text())
    assert (len(keywords_by_category), len(keywords_by_category["IT"])) == (202, 41)
    keywords.append(("router", "IT", 1))
    assert classify_and_count_queries() == 2


@pytest.mark.parametrize(
    "model, author, opening",
    [
        ("CountingModel", "counting", "2 payments were made."),
        ("FlakyModel", "offline-template", "# Spending briefing"),
    ],
)
def test_briefing_uses_configured_model_or_falls_back_to_template(
    spark, configure, tmp_path, model, author, opening
):
    configure({MODEL_CONFIG_KEY: f"{__name__}:{model}"})
    payments = assign_payment_ids([payment(), payment(supplier=None)])
    data_dir = create_data_dir(tmp_path / "data", payments=payments)
    (briefing,) = reporting.policy_briefing(spark, data_dir, str(tmp_path)).collect()
    assert briefing.written_by == author
    assert briefing.text.startswith(opening)
    (file,) = tmp_path.glob("briefing/*.txt")
    assert file.read_text("utf-8") == briefing.text + "\n"
