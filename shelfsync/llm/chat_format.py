"""Format conversations for chat training, with marks on the text the model learns to produce.

A compiled template renders one turn at a time. Turns meet in order inside sorted partitions and
stream through, so a conversation of any length needs the memory of one batch.

Control strings that occur inside a text are escaped: a backslash goes between the first character and
the rest, after any backslashes that stand there already. Taking one away again restores every text, so
the formatted output can be read back without loss and no text can forge a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.templates import compile_template

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
#: Renders one turn from ``role``, ``text``, ``first`` and ``previous`` (the role before).
TEMPLATE = """{% if first %}<s>{% endif %}[INST]{{ role | escape }}[/INST]\
{% if role == 'assistant' %}{% generation %}{{ text | escape }}{% endgeneration %}{% else %}{{ text | escape }}{% endif %}</s>"""

_RESTS = "|".join(re.escape(c[1:]) for c in sorted(CONTROLS, key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
_TURN = re.compile(r"(?:<s>)?\[INST\](.*?)\[/INST\](.*?)</s>", re.S)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render every row of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), in order within its conversation.

    Returns ``conv_id``, ``seq`` (0, 1, … in order), ``formatted`` and ``learned``, the array of
    ``[start, end)`` code point ranges of ``formatted`` under the loss mask. A conversation's
    training text is its ``formatted`` values in order. Rows of one turn number are ordered by role and
    text, repeated rows are repeated turns, a null turn number comes first, a null role or text is
    empty, and rows without ``conv_id`` form one conversation. Other columns are left out.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = compile_template(template, {"escape": escape})
        last: tuple = ()
        seq, previous = 0, None
        for rows in batches:
            out = []
            for conv, role, text in zip(rows["conv_id"].astype(object).where(rows["conv_id"].notna(), None), rows["role"], rows["text"]):
                if last != (conv,):
                    last, seq, previous = (conv,), 0, None
                pieces, at, learned = [], 0, []
                for piece, generated in turn({"role": role, "text": text, "first": seq == 0, "previous": previous}):
                    if generated and piece:
                        learned.append({"start": at, "end": at + len(piece)})
                    at += len(piece)
                    pieces.append(piece)
                out.append((conv, seq, "".join(pieces), learned))
                seq, previous = seq + 1, role
            yield pd.DataFrame(out, columns=["conv_id", "seq", "formatted", "learned"])

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                 F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(render, "conv_id long, seq long, formatted string, learned array<struct<start:int,end:int>>"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a text that ``TEMPLATE`` formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation: what was said, and what is learned from it.

    ``turns`` comes straight from ``format_turns``, whose partitions hold whole conversations in order.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        conv = said = learnt = None
        counts = [0, 0, 0]
        close = lambda: (conv, counts[0], said.hexdigest(), counts[1], learnt.hexdigest(), counts[2])
        for rows in batches:
            done = []
            for key, seq, formatted, learned in zip(rows["conv_id"].astype(object).where(rows["conv_id"].notna(), None),
                                                    rows["seq"], rows["formatted"], rows["learned"]):
                if seq == 0:
                    if said:
                        done.append(close())
                    conv, said, learnt, counts = key, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, text in read_turns(formatted):
                    said.update(f"{role}\n{text}\n".encode())
                    counts[0] += 1
                for span in learned:
                    text = unescape(formatted[span["start"]:span["end"]])
                    learnt.update(text.encode())
                    counts[1] += len(text)
                counts[2] += len(formatted)
            yield pd.DataFrame(done, columns=columns)
        if said:
            yield pd.DataFrame([close()], columns=columns)

    return turns.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all ``conversations`` and digest the output, one row per conversation."""
    return digest_conversations(format_turns(conversations))
