"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation is an optional system turn, then user and assistant in turn.
The cheapest edits that make one are found by a Viterbi search, cut into
stretches that run at once. Each stretch first searches back from a guessed
vector of costs at its end. It is searched again while the vector that the next
stretch gives differs from the one assumed by more than a constant, which seldom
lasts for more than a few turns. The costs then lead the choice of edits from
front to back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.runtime import shared_dir

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
STRETCH_BITS = 8  # a stretch has at most 256 turns
SPACE = " \t\n\x0b\f\r"

# What went before: nothing, the system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may follow, other than a system turn at the start.
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
FAR = 1 << 20
# A turn's code: the state it leads to if kept (0 for other roles), and these.
MUST_GO, IS_CUT_OFF, PADDING = 4, 8, 16
ROLES = {USER: "user", ASSISTANT: "assistant"}


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` in order over the whole table, with their place ``at``."""
    ties = [F.substring("text", 1, 100), F.md5("text")]
    order = ["conv_id", F.asc_nulls_first("turn"), "role", *ties]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Ranges are cut from a sample, so every step must read the same written rows.
    return (rows.repartitionByRange(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)
            .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint())


def find_faults(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``at``, the role's ``initial``, and ``fault``: the first of blank, duplicate and truncated, or null.

    A duplicate has the role and text of an earlier turn. A truncated text does not end in a full stop,
    an exclamation or a question mark.
    """
    ending = F.rtrim(F.col("text"), F.lit(SPACE))
    rows = numbered.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), (ending == "").alias("blank"),
                           F.md5(F.concat_ws(":", F.char_length("role"), "role", "text")).alias("name"),
                           (~F.substring(ending, -1, 1).isin(".", "!", "?")).alias("cut_off"))
    firsts = rows.groupBy("conv_id", "name").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut_off"), "truncated")
    return rows.join(firsts, "at", "left").select("conv_id", "turn", "at", "initial", fault.alias("fault"))


def _inserted(costs: np.ndarray) -> np.ndarray:
    """The costs if turns may be inserted first; two are enough to reach every state."""
    for _ in range(2):
        costs = np.minimum(costs, costs[:, FOLLOWS] + INSERT)
    return costs


END = _inserted(np.array([[0, FAR, FAR, 0]]))[0]


def _kept(codes: np.ndarray) -> np.ndarray:
    """Whether each turn may be kept in each state."""
    to = codes & 3
    return (to[:, None] == FOLLOWS) | ((to == SYSTEM)[:, None] & (np.arange(4) == START))


def _stay_cost(codes: np.ndarray) -> np.ndarray:
    """What it costs that a turn is not deleted."""
    return np.where(codes & MUST_GO, FAR, np.where(codes & IS_CUT_OFF, CUT_OFF, 0))


def search_back(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least cost to finish from each place and state, for many stretches at once (one a row, padded at the end)."""
    n, length = codes.shape
    costs = np.empty((length + 1, n, 4), dtype=np.int64)
    costs[length] = after
    for i in reversed(range(length)):
        code, later = codes[:, i], costs[i + 1]
        kept = np.where(_kept(code), np.take_along_axis(later, np.broadcast_to((code & 3)[:, None], (n, 4)), 1) + KEEP, FAR)
        best = np.minimum(later + DELETE, _stay_cost(code)[:, None] + np.minimum(kept, later[:, FOLLOWS] + REROLE))
        costs[i] = np.where((code & PADDING)[:, None] > 0, later, _inserted(best))
    return costs


def choose_edits(codes: np.ndarray, costs: np.ndarray, state: np.ndarray, last: np.ndarray) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """The cheapest edits from front to back, of equal ones the first in the alphabet, and the states reached.

    Edits come as (stretches, turn, letter, states), one tuple for each step.
    ``last`` tells which stretches end a conversation and so must end soundly.
    """
    n, length = codes.shape
    every, state, steps = np.arange(n), state.copy(), []
    for i in range(length + 1):
        code = codes[:, i] if i < length else np.full(n, PADDING)
        waiting = code & PADDING == 0 if i < length else last & (costs[i, every, state] > 0)
        while waiting.any():
            here, added = costs[i, every, state], waiting
            gone = kept = np.zeros(n, dtype=bool)
            if i < length:
                gone = waiting & (costs[i + 1, every, state] + DELETE == here)
                added = waiting & ~gone & (costs[i, every, FOLLOWS[state]] + INSERT == here)
                kept = waiting & ~gone & ~added & _kept(code)[every, state] & (
                    costs[i + 1, every, code & 3] + KEEP + _stay_cost(code) == here)
            changed = waiting & ~gone & ~added & ~kept
            state = np.where(added | changed, FOLLOWS[state], np.where(kept, code & 3, state))
            for letter, chosen in (("D", gone), ("I", added), ("K", kept), ("R", changed)):
                found = np.flatnonzero(chosen)
                if len(found):
                    steps.append((found, np.full(len(found), i), np.full(len(found), letter), state[found]))
            waiting = added if i < length else added & (costs[i, every, state] > 0)
    return steps, state


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch["codes"]
    lengths = lists.value_lengths().to_numpy()
    codes = np.full((batch.num_rows, max(1, lengths.max(initial=0))), PADDING, dtype=np.int64)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return codes


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, 4)


def _each(function: Callable[[pa.RecordBatch], dict[str, pa.Array]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                yield pa.RecordBatch.from_pydict(function(batch.slice(low, 1024)))
    return run


def _before(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """The costs before each stretch, less the smallest of them."""
    costs = search_back(_codes(batch), _vectors(batch["after"]))[0]
    costs -= costs.min(axis=1, keepdims=True)
    return {c: batch[c] for c in ("conv_id", "stretch", "codes", "next", "after")} | {"before": pa.array(costs.tolist(), pa.list_(pa.int64()))}


def _exits(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """The state after each stretch, for each state before it."""
    codes = _codes(batch)
    costs, never = search_back(codes, _vectors(batch["after"])), np.zeros(len(codes), dtype=bool)
    found = np.stack([choose_edits(codes, costs, np.full(len(codes), s), never)[1] for s in range(4)], axis=1)
    return {"conv_id": batch["conv_id"], "stretch": batch["stretch"], "exits": pa.array(found.tolist(), pa.list_(pa.int64()))}


def _entries(table: pa.Table) -> pa.Table:
    """The state before each stretch of one conversation."""
    table, state, states = table.sort_by("stretch"), START, []
    for exits in table["exits"].to_pylist():
        states.append(state)
        state = exits[state]
    return pa.table({"conv_id": table["conv_id"], "stretch": table["stretch"], "state": pa.array(states, pa.int64())})


def _edits(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    codes = _codes(batch)
    costs = search_back(codes, _vectors(batch["after"]))
    steps, _ = choose_edits(codes, costs, batch["state"].to_numpy(), batch["last"].to_numpy(zero_copy_only=False))
    row, turn, letter, state = (np.concatenate(parts) for parts in zip(*steps)) if steps else (np.zeros(0, dtype=np.int64),) * 4
    order = np.argsort(row, kind="stable")
    row, turn, letter, state = row[order], turn[order], letter[order], state[order]
    places = batch["places"].flatten().to_numpy()
    firsts = np.concatenate([[0], np.cumsum(batch["places"].value_lengths().to_numpy())])
    old = letter != "I"
    at = places[np.where(old, firsts[row] + turn, 0)]
    code = codes[row, np.where(old, turn, 0)]
    cost = np.select([letter == x for x in "DIRK"], [DELETE, INSERT, REROLE + _stay_cost(code), KEEP + _stay_cost(code)])
    new_role = [ROLES[s] if x in "IR" else None for x, s in zip(letter.tolist(), state.tolist())]
    return {"conv_id": batch["conv_id"].take(pa.array(row)), "stretch": batch["stretch"].take(pa.array(row)),
            "step": pa.array(np.arange(len(row)) - np.searchsorted(row, row)), "edit": pa.array(letter.tolist(), pa.string()),
            "cost": pa.array(cost, pa.int64()), "at": pa.array(at, mask=~old), "new_role": pa.array(new_role, pa.string())}


def _settled(stretches: DataFrame) -> DataFrame:
    """The costs ``after`` every stretch that is followed by another with a turn that may stay.

    ``stretches`` has ``conv_id``, ``stretch``, ``codes`` and ``next``, the stretch that follows or null.
    """
    kind = "conv_id long, stretch long, codes array<int>, next long, after array<long>, before array<long>"
    ends, guess = F.array(*map(F.lit, END.tolist())), F.array(*[F.lit(0)] * 4)
    state = stretches.withColumn("after", F.when(F.col("next").isNull(), ends).otherwise(guess).cast("array<long>"))
    state = state.mapInArrow(_each(_before), kind).checkpoint()
    while True:
        given = state.select("conv_id", F.col("stretch").alias("next"), F.col("before").alias("given"))
        least = F.array_min("after")
        checked = state.join(given, ["conv_id", "next"], "left").withColumn(
            "wrong", F.coalesce(F.transform("after", lambda x: x - least) != F.col("given"), F.lit(False))).checkpoint()
        wrong = checked.where("wrong")
        if wrong.isEmpty():
            return state.select("conv_id", "stretch", "after")
        again = wrong.withColumn("after", F.col("given")).select("conv_id", "stretch", "codes", "next", "after")
        state = checked.where("NOT wrong").select(*state.columns).union(again.mapInArrow(_each(_before), kind)).checkpoint()


def _stretches(faults: DataFrame) -> DataFrame:
    """Runs of up to 256 turns of one conversation: their ``codes`` and ``places``."""
    to = (F.when(F.col("initial") == "s", SYSTEM).when(F.col("initial") == "u", USER).when(F.col("initial") == "a", ASSISTANT).otherwise(0))
    code = (to + F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(0)
            + F.when(F.col("fault") == "truncated", IS_CUT_OFF).otherwise(0))
    return (faults.groupBy("conv_id", F.shiftright("at", STRETCH_BITS).alias("stretch"))
            .agg(F.sort_array(F.collect_list(F.struct("at", code.cast("int").alias("code")))).alias("turns"))
            .select("conv_id", "stretch", F.col("turns.code").alias("codes"), F.col("turns.at").alias("places")))


def _illegal(codes: Column, previous: Column) -> Column:
    """How many turns may not follow the one before; ``previous`` is the code before the first, or null."""
    sound = F.coalesce(previous, F.lit(-1))
    before = F.concat(F.array(sound), F.slice(codes, 1, F.size(codes) - 1))
    pairs = F.zip_with(before, codes, lambda a, b: F.when(a < 0, True).otherwise(
        (a.bitwiseAND(3) * 4 + b.bitwiseAND(3)).isin(4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER)))
    return F.size(F.filter(pairs, lambda ok: ~ok))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits that repair every conversation at the least cost, and what was wrong with each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored, and so are rows without a ``conv_id``. Turns are ordered by
    ``turn``, null first, ties by role and text. A null role or text counts as
    empty. Roles are told by their first letter.

    Blank and duplicate turns are deleted. Others are kept (free), given the
    role user or assistant (2) or deleted (3); an empty turn may be inserted
    anywhere (2). A truncated text that stays costs 1. Of equally cheap repairs
    the first in the alphabet is chosen.

    The first table has one row an edit, in the order of ``stretch`` and
    ``step``: ``conv_id``, ``edit`` (D, I, K or R), ``cost``, and the resulting
    ``role`` and ``text`` (those of the old turn for D). The second has, per
    conversation, ``gaps`` (turn numbers missing between the lowest and the
    highest), ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (turns that
    may not follow the one before).
    """
    shared_dir(turns.sparkSession)
    numbered = number_turns(turns)
    faults = find_faults(numbered).checkpoint()
    order = Window.partitionBy("conv_id").orderBy("stretch")
    stretches = _stretches(faults).withColumns({
        "last": F.lead("stretch").over(order).isNull(), "first": F.lag("stretch").over(order).isNull(),
        "previous": F.element_at(F.lag("codes").over(order), -1)}).checkpoint()

    # Where every turn must go, costs pass through unchanged.
    many = stretches.where("NOT (first AND last)")
    alive = many.where(F.exists("codes", lambda c: c.bitwiseAND(MUST_GO) == 0))
    settled = _settled(alive.select("conv_id", "stretch", "codes", F.lead("stretch").over(order).alias("next")))
    ends = F.array(*map(F.lit, END.tolist())).cast("array<long>")
    exits = (alive.join(settled, ["conv_id", "stretch"]).select("conv_id", "stretch", "codes", "after")
             .mapInArrow(_each(_exits), "conv_id long, stretch long, exits array<long>"))
    unchanged = F.array(*map(F.lit, range(4))).cast("array<long>")
    entries = (many.select("conv_id", "stretch").join(exits, ["conv_id", "stretch"], "left")
               .withColumn("exits", F.coalesce("exits", unchanged))
               .groupBy("conv_id").applyInArrow(_entries, "conv_id long, stretch long, state long"))
    known = entries.join(settled, ["conv_id", "stretch"], "left")
    edits = (stretches.join(known, ["conv_id", "stretch"], "left")
             .select("conv_id", "stretch", "codes", "places", "last", F.coalesce("after", ends).alias("after"),
                     F.coalesce("state", F.lit(START)).cast("long").alias("state"))
             .mapInArrow(_each(_edits), "conv_id long, stretch long, step long, edit string, cost long, at long, new_role string"))
    repaired = edits.join(numbered.select("at", "role", "text"), "at", "left").select(
        "conv_id", "stretch", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    numbers = faults.groupBy("conv_id", "turn").agg(*(count(f) for f in ("blank", "duplicate", "truncated")))
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    report = (numbers.groupBy("conv_id").agg(missing.alias("gaps"), *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")))
              .join(stretches.groupBy("conv_id").agg(F.sum(_illegal(F.col("codes"), F.col("previous"))).alias("illegal")), "conv_id"))
    return repaired, report
