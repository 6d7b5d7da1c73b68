import hashlib
import random
import re

from shelfsync.llm import turn_repair as T

# Made-up turns: good ones, blank ones, one without a closing mark and ones of unknown role.
TEXTS = ["Fine.", "Why?", "Cut of", "", " \t", None, "Yes! ", "Fine."]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]


def edits(rows, at=0, roles="", audit="", cost=0, inserted=0):
    """Every way to edit ``rows`` from place ``at`` on: (cost, audit, resulting turns)."""
    if not re.fullmatch("(s?(ua)*u?)?", roles):
        return
    if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit, ()
    if inserted < 2:
        for role in ("user", "assistant"):
            for c, a, turns in edits(rows, at, roles + role[0], audit + "I", cost + 2, inserted + 1):
                yield c, a, ((role, ""), *turns)
    if at == len(rows):
        return
    role, text, fault = rows[at]
    yield from edits(rows, at + 1, roles, audit + "D", cost + 3)
    if fault in ("blank", "duplicate"):
        return
    for letter, new, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
        if new[:1] in ("s", "u", "a"):
            for c, a, turns in edits(rows, at + 1, roles + new[0], audit + letter, cost + price + (fault == "truncated")):
                yield c, a, ((new, text), *turns)


def plain_report(turns):
    rows, seen = [], set()
    for turn, role, text in sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                                   key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        said = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit, repaired = min(edits(rows))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == kind for _, _, f in rows) for kind in T.FAULTS],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def test_repairs_equal_trying_every_edit(spark):
    rng = random.Random(3)
    conversations = {2**60 + i: [(rng.choice([None, 1, 2, 3, 4, 9]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(6))]
                     for i in range(150)}
    conversations[None] = [(None, "user", "Hm."), (None, "user", "Hm.")]
    rows = [(c, *t, "x") for c, turns in conversations.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, Audit string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in T.repair_report(frame, ids).collect()}
    assert found == {c: plain_report(turns) for c, turns in conversations.items()}
    assert T.repair_report(frame.limit(0)).count() == 0


def test_long_conversation_keeps_its_texts(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5001) if i != 2500]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = T.plan_repairs(frame)
    plan = plans.first()
    assert (plan["gaps"], plan["illegal"], plan["cost"]) == (1, 1, 4)
    repaired = [(r["role"], r["text"]) for r in T.apply_repairs(frame, plans).orderBy("seq").collect()]
    assert repaired[:4] == [(r[2], r[3]) for r in rows[:4]] and len(repaired) == 5002
    assert all(role == ("user", "assistant")[i % 2] for i, (role, _) in enumerate(repaired))
