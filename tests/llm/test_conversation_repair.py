import hashlib
import heapq
import random

from arbora.llm.conversation_repair import cheapest_edits, repair_conversations, tables

WHITE = " \t\n\v\f\r"


def brute_repair(turns):
    """Dijkstra over (cost, edits): the first complete repair is the cheapest, ties ASCII-least."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, place, roles = heapq.heappop(heap)
        last = roles[-1:]
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(turns) and last in ("", "a"):
            return cost, edits
        following = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", place, following))
        if place < len(turns):
            initial, fault = turns[place]
            heapq.heappush(heap, (cost + 4, edits + "D", place + 1, last))
            if fault not in (1, 2):
                extra = 3 * (fault == 3)
                if initial == following or (initial == "s" and not roles):
                    heapq.heappush(heap, (cost + extra, edits + "K", place + 1, initial))
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", place + 1, following))


def test_edits_match_a_search_of_all_repairs():
    rng = random.Random(8)
    assert len(tables()[0]) < 200
    for _ in range(3000):
        turns = [(rng.choice("ssuuaat"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(14))]
        symbols = bytes(8 if f in (1, 2) else 2 * ("sua".find(i) % 4) + (f == 3) for i, f in turns)
        assert cheapest_edits(symbols) == brute_repair(turns)


def plain_report(turns):
    """Made-up turns (turn, role, text), taken one by one."""
    turns = sorted(((n, r or " ", " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    counts, seen, marked = [0, 0, 0, 0], set(), []
    for _, role, text in turns:
        body = text.rstrip(WHITE)
        fault = 1 if not body else 2 if (role, text) in seen else 3 if body[-1] not in ".!?" else 0
        seen.add((role, text))
        counts[fault] += 1
        marked.append((role[:1], fault))
    numbers = {n for n, _, _ in turns if n is not None}
    cost, audit = brute_repair(marked)
    rest, roles, lines = iter(turns), "", []
    for edit in audit:
        _, role, text = (0, "", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if roles[-1:] == "u" else "user"
        roles += role[0]
        lines.append(f"{role}:{text}")
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts[1:], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_match_turns_taken_one_by_one(spark):
    rng = random.Random(9)
    conversations = {}
    for key in [None, *range(60)]:
        numbers = rng.sample(range(-3, 40), rng.randrange(1, 12))
        conversations[key] = [
            (n, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             rng.choice([None, "", " \n", "Yes.", "No!\n", "Why? ", "and then", "So", f"Point {n}."]))
            for n in numbers
        ]
        if rng.random() < 0.3:
            conversations[key] += [conversations[key][0], (None, "user", "Hello.")]
    conversations[7] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(25_000)]
    rows = [(k, n, r, t, "extra") for k, turns in conversations.items() for n, r, t in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, hash string")
    every = spark.createDataFrame([(k,) for k in [*conversations, 999, 999]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(turns, conversations=every).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    del conversations[7]
    assert found.pop(7)[5:7] == (0, "K" * 25_000)
    assert found == {k: plain_report(turns) for k, turns in conversations.items()} | {999: empty}
    assert repair_conversations(turns.limit(0)).count() == 0
