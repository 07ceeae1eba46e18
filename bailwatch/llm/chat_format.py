"""Chat transcripts as training text that reads back exactly.

Grammar of the template:

    transcript = { turn }
    turn       = "[INST]" role newline text "[/INST]"      every role but assistant
               | "<s>" text "</s>"                          assistant

Each turn is rendered, parsed again and compared with its source. When they
differ, or the text holds a control string that a tokenizer would obey, the text
is escaped: one backslash goes into every control string (one more, if some are
there), and the parser takes one out. Only the assistant's text carries training
loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bailwatch.session import ship_package

ASSISTANT = "assistant"
_CONTROL = re.compile(r"(\[/?|</?)(\\*)(INST\]|s>)")
_BARE = re.compile(r"\[/?INST\]|</?s>")
_ESCAPED = re.compile(r"(\[/?|</?)\\(\\*)(INST\]|s>)")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(transcript: str) -> Iterator[tuple[str, str, int, int]]:
    """The turns of a transcript: role, text, and where the rendered text
    begins and ends. Raises ValueError where the grammar does not hold."""
    at = 0
    while at < len(transcript):
        if transcript.startswith("<s>", at):
            role, start, close = ASSISTANT, at + 3, "</s>"
        elif transcript.startswith("[INST]", at) and (line := transcript.find("\n", at)) > 0:
            role, start, close = unquote(transcript[at + 6:line]), line + 1, "[/INST]"
        else:
            raise ValueError(f"no turn begins at character {at}")
        end = transcript.find(close, start)
        if end < 0:
            raise ValueError(f"the turn at character {at} does not end")
        yield role, unescape(transcript[start:end]), start, end
        at = end + len(close)


def render(role: str, text: str) -> str:
    """One turn in the template, escaped if it would not read back or holds a
    bare control string."""
    for body in (text, escape(text)):
        if _BARE.search(body):
            continue
        turn = f"<s>{body}</s>" if role == ASSISTANT else f"[INST]{quote(role)}\n{body}[/INST]"
        try:
            if [t[:2] for t in parse(turn)] == [(role, text)]:
                return turn
        except ValueError:
            pass
    raise AssertionError("an escaped turn always reads back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Render every row of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``turn`` and ``formatted``; a conversation's
    transcript is its rows' ``formatted`` in order of turn, joined with nothing
    between. Turns are rendered one by one, so a conversation of any length
    needs no task to hold it. A null role or text counts as empty; repeated
    rows stay; other columns are ignored; an empty table gives an empty result.
    """
    ship_package(conversations.sparkSession)

    @F.pandas_udf("string")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render(r or "", t or "") for r, t in zip(roles, texts)], dtype=object)

    return conversations.select("conv_id", "turn", rendered("role", "text").alias("formatted"))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read transcripts back and digest what they say.

    Returns per conversation ``n_turns``; ``turns_sha256`` over role, newline,
    text, newline of each turn; ``loss_chars`` and ``loss_sha256`` of the text
    that carries loss; ``formatted_chars``. Rows stream through in order, so
    memory does not grow with a conversation. Rows of equal turn are ordered
    by their rendered text, a null turn comes first.
    """
    ship_package(formatted.sparkSession)
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []

        def row():
            conv, turns, chars, all_text, loss, loss_chars = current
            return conv, turns, all_text.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            for conv, segment in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None),
                                     batch["formatted"]):
                if current is None or current[0] != conv:
                    if current is not None:
                        done.append(row())
                    current = [conv, 0, 0, hashlib.sha256(), hashlib.sha256(), 0]
                current[2] += len(segment)
                for role, text, _, _ in parse(segment):
                    current[1] += 1
                    current[3].update(f"{role}\n{text}\n".encode("utf-8"))
                    if role == ASSISTANT:
                        current[4].update(text.encode("utf-8"))
                        current[5] += len(text)
            if done:
                yield pd.DataFrame(done, columns=columns)
                done = []
        if current is not None:
            yield pd.DataFrame([row()], columns=columns)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
