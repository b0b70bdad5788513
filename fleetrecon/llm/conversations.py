"""Repair of conversations: the cheapest edits that make the turns follow each other as they should.

Sound turns read ``(s?(ua)+)?`` by the first letters of their roles: a system message at
most, then user and assistant in turn, or nothing.  A turn may be kept (K), given the role
user or assistant (R), deleted (D), and an empty one inserted (I).

Every conversation is written as one letter a turn: its role and its fault.  What the rest
of a conversation costs depends on those letters alone, so equal endings are one node of a
word graph (DAWG) for all conversations.  Conversations are sorted by their letters from the
end; neighbours then share their endings, and each node's costs and best edits are worked
out once for each state of the grammar.  Nodes with the same letter and the same costs
behind them also share their edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrecon.session import materialize

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: What may follow, by the turns so far: none, a system message, a user's turn, an assistant's turn.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEW_ROLE = {2: "user", 3: "assistant"}
#: For each of those, where an inserted or reroled turn leads.
_NEXT = (2, 2, 3, 2)
_BLANKS = " \t\n\x0b\f\r"
EMPTY_DIGEST = hashlib.sha256().hexdigest()

Edit = tuple[str, str | None]  # letter and new role
#: After the last turn: costs, and the turns to insert.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
_END_EDITS = ([], [("I", "user"), ("I", "assistant")], [("I", "assistant")], [])


@lru_cache(maxsize=1 << 16)
def node_edits(letter: str, behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[tuple[Edit, ...], int], ...]]:
    """Costs of a turn and all behind it, by state, and the edits up to this turn with the state after them.

    Letters are s, u, a and o for other roles, capitals for truncated turns, x for turns that must go.
    Of edits that cost the same, those whose letters come first in the alphabet are chosen.
    """
    least, choices = [], []
    for state in range(4):
        options = [(DELETE_COST + behind[state], "D", state)]
        if letter != "x":
            extra = TRUNCATED_COST if letter.isupper() else 0
            if (kept := _FOLLOWS[state].get(letter.lower())) is not None:
                options.append((extra + behind[kept], "K", kept))
            options.append((extra + REROLE_COST + behind[_NEXT[state]], "R", _NEXT[state]))
        choices.append(options)
        least.append(min(options)[0])
    for _ in range(3):  # one inserted turn leads to a state that may itself begin with one
        least = [min(least[s], INSERT_COST + least[_NEXT[s]]) for s in range(4)]
    moves = []
    for state in range(4):
        edits: list[Edit] = []
        while True:
            options = [*choices[state], (INSERT_COST + least[_NEXT[state]], "I", -1)]
            kind, then = min((k, t) for cost, k, t in options if cost == least[state])
            if kind != "I":
                break
            state = _NEXT[state]
            edits.append(("I", _NEW_ROLE[state]))
        edits.append((kind, _NEW_ROLE[then] if kind == "R" else None))
        moves.append((tuple(edits), then))
    return tuple(least), tuple(moves)


def cheapest_edits(endings: Iterable[str]) -> Iterator[tuple[int, list[Edit]]]:
    """Cost and edits for each conversation, given as letters from the last turn to the first, in sorted order."""
    path = [(0, END_COSTS, ())]  # the nodes of the current ending: cost so far, costs above it by state, edits
    last, result = "", None
    for letters in endings:
        if result is None or letters != last:
            shared = 0
            for a, b in zip(letters, last):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for letter in letters[shared:]:
                base, behind, _ = path[-1]
                costs, moves = node_edits(letter, behind)
                low = min(costs)
                path.append((base + low, tuple(c - low for c in costs), moves))
            edits, state = [], 0
            for _, _, moves in reversed(path[1:]):
                some, state = moves[state]
                edits += some
            last, result = letters, (path[-1][0] + path[-1][1][0], edits + _END_EDITS[state])
        yield result


def _bare(text: Column) -> Column:
    """The text without white space at its end."""
    return F.rtrim(text, F.lit(_BLANKS))


def place_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """Every turn with its place (from 1), fault and letter; written once as a table.

    Turns follow their number, nulls first, then role and text; a null role or text is one space.
    The first of these faults counts: blank, duplicate (role and text came before), truncated (no
    ``.``, ``!`` or ``?`` at the end).  Rows without an id are left out.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    initial = F.substring("role", 1, 1)
    fault = (F.when(_bare(F.col("text")) == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(_bare(F.col("text")), F.lit(1)).isin(".", "!", "?"), "truncated"))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    before = F.lag(initial).over(order)
    placed = rows.withColumn("copy", F.row_number().over(same)).select(
        "id", "turn", "role", "text", fault.alias("fault"), F.row_number().over(order).alias("place"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
    return materialize(placed.withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                                         .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)), "turns")


def plan_repairs(placed: DataFrame) -> DataFrame:
    """A row per conversation: its faults, the cost and letters of the cheapest edits, and the edits themselves.

    Only letters are gathered here, no texts: a conversation's plan takes some tens of bytes a turn.
    """
    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    endings = placed.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *count.values(), F.count_if("illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("place", "letter")), asc=False).alias("letters"))
    endings = endings.withColumn("letters", F.array_join(F.transform("letters", lambda x: x["letter"]), ""))
    edit = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def endings_of() -> Iterator[str]:
            for batch in batches:
                for a in range(0, batch.num_rows, 1000):
                    held.append(batch.slice(a, 1000))
                    yield from held[-1]["letters"].to_pylist()

        found = []
        for result in cheapest_edits(endings_of()):
            found.append(result)
            if len(found) == held[-1].num_rows:
                rows, last, made = [], None, []
                for _, edits in found:
                    if edits is not last:
                        places = np.cumsum([kind != "I" for kind, _ in edits]).tolist()
                        made = [{"place": None if kind == "I" else p, "role": role}
                                for (kind, role), p in zip(edits, places, strict=True) if kind != "D"]
                        last = edits
                    rows.append(made)
                yield pa.RecordBatch.from_arrays(
                    [*held.pop().drop_columns(["letters"]).columns, pa.array([cost for cost, _ in found], pa.int64()),
                     pa.array(["".join(kind for kind, _ in edits) for _, edits in found]), pa.array(rows, edit)], names=names)
                found = []

    names = [*[c for c in endings.columns if c != "letters"], "cost", "audit", "kept"]
    schema = ", ".join(f"{c} {t}" for c, t in endings.drop("letters").dtypes)
    return (endings.repartitionByRange("letters", "id").sortWithinPartitions("letters")
            .mapInArrow(plan, f"{schema}, cost bigint, audit string, kept array<struct<place:int,role:string>>"))


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: id, step (from 0, in order), role, text."""
    steps = plans.select("id", F.posexplode("kept").alias("step", "edit")).select(
        "id", "step", F.col("edit.place").alias("place"), F.col("edit.role").alias("new_role"))
    return steps.join(placed.select("id", "place", "role", "text"), ["id", "place"], "left").select(
        "id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(id, digest): SHA-256 of each conversation's ``role:text`` lines, in order of step.

    A task reads a conversation as a stream, so its length does not matter.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for b in batches:
            ids, digests = [], []
            for i, line in zip(b["id"].to_pylist(), b["line"].to_pylist(), strict=True):
                if running is None or i != current:
                    if running is not None:
                        ids.append(current)
                        digests.append(running.hexdigest())
                    current, running = i, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array(ids, b["id"].type), pa.array(digests, pa.string())], names=["id", "digest"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], b["id"].type), pa.array([running.hexdigest()])],
                                             names=["id", "digest"])

    return (turns.select("id", "step", F.concat_ws(":", "role", "text").alias("line"))
            .repartition("id").sortWithinPartitions("id", "step").select("id", "line")
            .mapInArrow(digest, f"id {turns.schema['id'].dataType.simpleString()}, digest string"))


def repair_report(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """A row per conversation: its faults, the cheapest repair, and the digest of the repaired conversation.

    gaps counts the turn numbers that are missing between the first and the last; illegal the
    neighbouring turns whose roles may not follow each other.  See ``place_turns`` for order, nulls,
    repeated rows and faults; further columns are ignored, and an empty table gives no rows.
    """
    placed = place_turns(turns, id_col, turn_col, role_col, text_col)
    plans = materialize(plan_repairs(placed), "repairs")
    digests = conversation_digests(repaired_turns(placed, plans))
    return plans.drop("kept").join(digests, "id", "left").select(
        F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.lit(EMPTY_DIGEST)).alias("repaired_sha256"))
