"""Repair of conversations whose turns are damaged or out of order.

Chat models are trained on conversations in which the user and the assistant alternate, after an
optional system message: their roles' initials read ``(s?(ua)+)?``. A damaged conversation is aligned to every
string of that form whose length can be the cheapest (Wagner and Fischer's edit distance). A plain repair
is found first; its cost bounds how far an alignment can stray from the diagonal (Ukkonen), so only
a band of each matrix is filled. The edits of the cheapest alignment are the conversation's audit.

Only one letter for each turn is brought together by conversation; texts stream through the tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

#: What an edit costs: to change a role, delete a turn, insert one, and to keep a text that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Conversations whose band has more cells than this (64 MB) are aligned to all lengths at once.
MOST_CELLS = 1 << 24
#: Distinct conversations, as strings of letters, whose audits a task remembers.
REMEMBERED = 100_000
#: Rows of a batch that tasks return.
BATCH_ROWS = 4_096

_FAR = np.int32(1 << 30)
_FIXED = "-"


def plain_cost(turns: str) -> int:
    """What it costs to keep all turns that may stay and to insert or change roles where two don't alternate."""
    cost, expected = 0, "su"
    for turn in turns.replace(_FIXED, ""):
        role = turn.lower()
        cost += TRUNCATED * turn.isupper()
        if role in expected:
            expected = "a" if role == "u" else "u"
        elif role in "ua":
            cost += INSERT  # the other role comes in between, so the same one is expected next
            expected = "a" if role == "u" else "u"
        else:
            cost += REROLE
            expected = "u" if expected == "a" else "a"
    # An open pair is closed; a system message alone gets a pair.
    return cost + 2 * INSERT


def align(turns: str) -> tuple[int, str]:
    """Least cost and audit of a conversation.

    ``turns`` has a letter for each turn: ``s``, ``u`` or ``a`` for its role, ``x`` for any other one, in
    upper case if the text breaks off, or ``-`` if the turn must be deleted. The audit has the initials of
    the edits: Keep, Rerole, Delete, Insert. Of equally cheap audits, the first in ASCII order wins.
    """
    bound = plain_cost(turns)
    fewer, more = bound // DELETE + 1, bound // INSERT
    if (len(turns) + 1) * (fewer + more + 1) > MOST_CELLS:
        return align_any_length(turns)
    return _align_by_length(turns, fewer, fewer + more + 1)


def _align_by_length(turns: str, fewer: int, width: int) -> tuple[int, str]:
    """``pairs[i][w]`` is the cost of aligning the turns from i on to the last r roles of ...uaua, where r is
    the number of turns left that may stay, less ``fewer``, plus w. ``opened[i][w]`` is the same with a system
    message before these roles. As all targets of a kind end alike, each cell serves every length."""
    n = len(turns)
    stay = np.concatenate([np.cumsum([t != _FIXED for t in turns[::-1]])[::-1], [0]]).astype(np.int64)
    step = np.arange(width)
    pairs, opened = np.full((2, n + 1, width + 1), _FAR, np.int32)  # the last column stands for all beyond the band
    left = step - fewer
    pairs[n, :-1] = np.where(left >= 0, INSERT * left, _FAR)
    for i in range(n - 1, -1, -1):
        turn, left = turns[i], stay[i] - fewer + step
        if turn == _FIXED:
            pairs[i, :-1], opened[i, :-1] = pairs[i + 1, :-1] + DELETE, opened[i + 1, :-1] + DELETE
        else:
            role, extra = turn.lower(), TRUNCATED * turn.isupper()
            change = np.where(left % 2 == 1, REROLE * (role != "a"), REROLE * (role != "u")) + extra
            pairs[i, :-1] = np.minimum(pairs[i + 1, 1:] + DELETE, np.where(left > 0, pairs[i + 1, :-1] + change, _FAR))
            opened[i, :-1] = opened[i + 1, 1:] + DELETE
            if role == "s":
                opened[i, :-1] = np.minimum(opened[i, :-1], np.where(left > 0, pairs[i + 1, 1:] + extra, _FAR))
        pairs[i, :-1] = np.minimum.accumulate(pairs[i, :-1] - INSERT * step) + INSERT * step
        np.minimum(pairs[i], _FAR, out=pairs[i])
        np.minimum(opened[i], _FAR, out=opened[i])

    def cost(table: np.ndarray, i: int, r: int) -> int:
        w = r - stay[i] + fewer
        return int(table[i, w]) if 0 <= w < width else int(_FAR)

    def audit(r: int, table: np.ndarray) -> str:
        edits, i = [], 0
        while i < n or r:
            now = cost(table, i, r)
            if i < n and cost(table, i + 1, r) + DELETE == now:
                edits.append("D")
                i += 1
            elif table is opened:
                edits.append("K")
                i, table = i + 1, pairs
            elif r and cost(pairs, i, r - 1) + INSERT == now:
                edits.append("I")
                r -= 1
            else:
                edits.append("K" if turns[i].lower() == "ua"[r % 2] else "R")
                i, r = i + 1, r - 1
        return "".join(edits)

    lengths = [int(r) for r in stay[0] - fewer + step if r >= 0 and r % 2 == 0]
    found = [(cost(table, 0, r), r, table) for table in (pairs, opened) for r in lengths if r or table is pairs]
    least = min(c for c, _, _ in found)
    return least, min(audit(r, table) for c, r, table in found if c == least)


#: What may come next: a pair or the end; an assistant; anything, as nothing has come yet; a user, after a system message.
_PAIR, _ANSWER, _START, _QUESTION = range(4)
_AFTER = (_ANSWER, _PAIR, _ANSWER, _ANSWER)


def align_any_length(turns: str) -> tuple[int, str]:
    """:func:`align` for very long conversations, in time and memory that grow with their turns only.

    Costs are kept by what may come next instead of by length. The result is the same."""
    n = len(turns)
    costs = np.zeros((n + 1, 4), np.int64)
    costs[n] = 0, INSERT, 0, 2 * INSERT

    def kept(i: int, state: int) -> tuple[int, str, int]:
        """Cost, edit and next state if a turn stays."""
        role, extra = turns[i].lower(), TRUNCATED * turns[i].isupper()
        if role == "s" and state == _START:
            # A user's message in its place is never cheaper than the pair that a lone system message needs less REROLE.
            as_system = int(costs[i + 1, _QUESTION]) + extra, "K", _QUESTION
            as_user = int(costs[i + 1, _ANSWER]) + extra + REROLE, "R", _ANSWER
            return min(as_system, as_user)
        same = role == ("a" if state == _ANSWER else "u")
        return int(costs[i + 1, _AFTER[state]]) + extra + REROLE * (not same), "K" if same else "R", _AFTER[state]

    for i in range(n - 1, -1, -1):
        now = [int(c) + DELETE for c in costs[i + 1]]
        if turns[i] != _FIXED:
            now = [min(c, kept(i, state)[0]) for state, c in enumerate(now)]
        for state in (*range(4), *range(4)):
            now[state] = min(now[state], now[_AFTER[state]] + INSERT)
        costs[i] = now

    edits, i, state = [], 0, _START
    while i < n or costs[i, state]:
        if i < n and costs[i + 1, state] + DELETE == costs[i, state]:
            edits.append("D")
            i += 1
        elif costs[i, _AFTER[state]] + INSERT == costs[i, state]:
            edits.append("I")
            state = _AFTER[state]
        else:
            _, edit, state = kept(i, state)
            edits.append(edit)
            i += 1
    return int(costs[0, _START]), "".join(edits)


def _filled(turns: DataFrame) -> DataFrame:
    """The turns with a space for each missing role and text, and a digest that orders turns of equal number and role."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def _by_conversation(rows: DataFrame, conversation: Callable[[object, Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """``conversation(id, rows)`` for each conversation, whose id is the first column. Its rows must follow each
    other; they are read one by one, so none is held because it is long."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        results = chain.from_iterable(conversation(key, own) for key, own in groupby(found, itemgetter(0)))
        while held := list(islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _auditor() -> Callable[[object, Iterator[tuple]], Iterator[tuple]]:
    remembered: dict[str, tuple[int, str]] = {}

    def audit(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        letters, faults, numbers, illegal = [], Counter(), [], 0
        before = None
        for _, turn, initial, fault in turns:
            if turn is not None:
                numbers = [numbers[0] if numbers else turn, turn, numbers[2] + (turn != numbers[1]) if numbers else 1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            faults[fault] += 1
            letter = initial if initial in ("s", "u", "a") else "x"
            letters.append(_FIXED if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        key = "".join(letters)
        if key not in remembered:
            if len(remembered) >= REMEMBERED:
                remembered.clear()
            remembered[key] = align(key)
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *remembered[key]

    return audit


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has a row for each turn: ``conv_id, turn, role, text``; other columns are ignored. A null role or
    text counts as one space. Turns are taken by number, nulls first; those of equal number by role and digest
    of the text. Returned for each conversation:

    - ``gaps``: missing numbers between the first and the last turn;
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no text; role and text of an
      earlier turn; a text that doesn't end with ``.``, ``!`` or ``?``;
    - ``illegal``: neighbours that don't alternate;
    - ``cost`` and ``audit``: see :func:`align`. Blank and duplicate turns are always deleted.
    """
    small = _filled(turns).select(
        "conv_id", "turn", "role", "digest", (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(seen, "duplicate").when(F.col("open"), "truncated")
    rows = small.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "digest")
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")])
    return _by_conversation(rows.select("conv_id", "turn", F.substring("role", 1, 1), "fault"), _auditor(), schema)


def _repair(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Follows the audit, which comes before the turns."""
    audit, position = next(rows)[3], 0
    system = (len(audit) - audit.count("D")) % 2  # only a system message makes the number of turns odd
    for edit in audit:
        expected, text = ("assistant" if (position - system) % 2 else "user"), ""
        role = expected
        if edit != "I":
            _, own, text, _ = next(rows)
            role = own if edit == "K" else expected
        if edit != "D":
            yield conv_id, position, role, text, edit
            position += 1


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`audit_conversations`: ``conv_id, position, role, text, edit``.

    Inserted turns have an empty text. The turns of a conversation follow each other in order. One of which no
    turn is left isn't returned."""
    marked = _filled(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    rows = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), "turn", "role", "digest")
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL("position long, role string, text string, edit string")])
    return _by_conversation(rows.select("conv_id", "role", "text", "audit"), _repair, schema)


def _digest(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
    digest, between = sha256(), ""
    for _, role, text in turns:
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    yield conv_id, digest.hexdigest()


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as lines of ``role:text``, to tell whether it has changed:
    ``conv_id, sha256``. Takes the result of :func:`repair_conversations` as it is, in its order."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])
    return _by_conversation(repaired.select("conv_id", "role", "text"), _digest, schema)
