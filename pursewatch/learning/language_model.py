"""Provider-agnostic interface for calling language models."""

import json
import os
import pkgutil
import time
import urllib.request
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import SparkSession

from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

MODEL_CONFIG_KEY = "spark.pursewatch.languageModel"
URL_CONFIG_KEY = f"{MODEL_CONFIG_KEY}.url"
PARALLEL_REQUESTS_CONFIG_KEY = f"{MODEL_CONFIG_KEY}.parallelRequests"
API_KEY_ENV_VAR = "PURSEWATCH_MODEL_KEY"


class LanguageModel(Protocol):
    """Language model client. It is pickled and called from tasks, so it should connect lazily."""

    name: str

    def reply(self, instructions: str, payload: str) -> str:
        """Return the model's response to ``instructions`` for the JSON document ``payload``."""


class ModelUnavailable(RuntimeError):
    """Raised when every attempt to query a model fails or returns an empty reply."""


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for a chat-completions endpoint, which most model providers and servers support.

    The optional API key is read from ``PURSEWATCH_MODEL_KEY`` by the process making the request, so
    it never appears in a query plan or a serialised task.
    """

    name: str
    url: str
    max_tokens: int = 2000
    timeout_seconds: float = 120

    def reply(self, instructions: str, payload: str) -> str:
        body = {
            "model": self.name,
            "max_tokens": self.max_tokens,
            "messages": [
                {"role": "system", "content": instructions},
                {"role": "user", "content": payload},
            ],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def get_configured_model(spark: SparkSession) -> LanguageModel | None:
    """Return the model configured by ``spark.pursewatch.languageModel``, or None if unset.

    If ``spark.pursewatch.languageModel.url`` is set, the value is a model name at that endpoint.
    Otherwise it is a ``module:factory`` reference to a callable that returns a ``LanguageModel``.
    """
    name = spark.conf.get(MODEL_CONFIG_KEY, None)
    url = spark.conf.get(URL_CONFIG_KEY, None)
    if not name:
        return None
    return ChatEndpoint(name, url) if url else pkgutil.resolve_name(name)()


def get_max_parallel_requests(spark: SparkSession) -> int:
    """Return the configured limit on concurrent requests, defaulting to one per core."""
    return int(
        spark.conf.get(
            PARALLEL_REQUESTS_CONFIG_KEY, str(spark.sparkContext.defaultParallelism)
        )
    )


def query_with_retries(
    model: LanguageModel,
    instructions: str,
    payload: str,
    max_attempts: int = 3,
    pause: float = 0.5,
) -> str:
    """Query the model, retrying errors and empty replies with exponential backoff."""
    last_error = None
    for attempt in range(max_attempts):
        time.sleep(pause * (2**attempt - 1))
        try:
            if text := model.reply(instructions, payload).strip():
                return text
        except Exception as error:
            last_error = error
    raise ModelUnavailable(
        f"{model.name} gave no answer: {last_error or 'empty reply'}"
    ) from last_error
