"""Client for a hosted language model. Runs on executors and imports nothing from this package."""

import json
import logging
import os
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa

logger = logging.getLogger(__name__)

SYSTEM_PROMPT = (
    "You get a JSON list of expense ledger names from an Indian company's books. For each name, decide under which"
    " section of the Income-tax Act tax is deducted at source, such as 194C or 194J, or NA if under none. Answer"
    " with one JSON object from name to section and nothing else."
)

JSON_MEMBERS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))

# Takes ledger names and returns the model's reply as text.
ChatRequestFn = Callable[[Sequence[str]], str]


class MissingApiKeyError(Exception):
    """The API key is not set. No request can succeed, so unlike other request errors this fails the job."""


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for an HTTP chat-completions service.

    The API key is read on the executor from the environment variable named by ``key_variable``, so it never appears
    in query plans or logs.
    """

    url: str
    model: str
    key_variable: str
    timeout_seconds: float = 60

    def request(self, names: Sequence[str]) -> urllib.request.Request:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise MissingApiKeyError(
                f"Set {self.key_variable} on the executors to the key of the model service."
            )
        messages = [
            {"role": "system", "content": SYSTEM_PROMPT},
            {"role": "user", "content": json.dumps(list(names))},
        ]
        body = json.dumps({"model": self.model, "temperature": 0, "messages": messages})
        headers = {
            "Authorization": f"Bearer {api_key}",
            "Content-Type": "application/json",
        }
        return urllib.request.Request(self.url, body.encode(), headers)

    def __call__(self, names: Sequence[str]) -> str:
        with urllib.request.urlopen(
            self.request(names), timeout=self.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def make_calls(
    batches: Iterable[pa.RecordBatch], ask: ChatRequestFn, seconds_apart: float
) -> Iterator[pa.RecordBatch]:
    """Send one rate-limited request for each row's ``asked`` names. Failed requests get a null reply."""
    next_request_time = time.monotonic() + seconds_apart
    for batch in batches:
        timestamps, replies = [], []
        for names in batch["asked"].to_pylist():
            time.sleep(max(0.0, next_request_time - time.monotonic()))
            next_request_time = time.monotonic() + seconds_apart
            try:
                replies.append(ask(names))
            except MissingApiKeyError:
                raise
            except Exception:
                logger.exception(
                    "A call to the classifier failed; its ledgers stay uncached."
                )
                replies.append(None)
            timestamps.append(datetime.now(UTC))
        received_at = pa.array(timestamps, pa.timestamp("us", "UTC"))
        yield batch.add_column(1, "received_at", received_at).append_column(
            "reply", pa.array(replies, pa.string())
        )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()


def reply_members(reply: str | None) -> list[tuple[str, str | None]] | None:
    """Parse a reply into ordered (name, value) pairs, or return None if it is not exactly one JSON object.

    String and integer values are returned as text; other values become None. Spark's JSON parser is not used because
    it accepts trailing text and cannot distinguish strings from other value types.
    """
    try:
        members = json.loads(
            reply or "",
            object_pairs_hook=tuple,
            parse_int=str,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(members, tuple):
        return None
    return [
        (
            _sanitize_utf8(name),
            _sanitize_utf8(value) if isinstance(value, str) else None,
        )
        for name, value in members
    ]


def members_of_replies(replies: pa.Array) -> pa.Array:
    return pa.array(map(reply_members, replies.to_pylist()), JSON_MEMBERS_TYPE)
