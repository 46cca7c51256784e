"""The filter audit against plain counting over every order of the filters."""

from itertools import permutations

from postpulse.llm.filter_audit import FILTERS, audit_filters, neighbour_swaps

# Made up for the tests: texts on both sides of each limit, copies across sources, nulls and empty texts.
LONG = " ".join(f"w{i}" for i in range(60))
TEXTS = [None, "", "short", LONG, LONG, LONG + " #tag", "A" * 10 + " " + LONG, "same " * 60, "Same same " * 30, "ÄÖ " * 50,
         "a b\x0bc\x1fd" * 20, "$ " + "x " * 55, LONG.upper(), " ".join(f"é{i}" for i in range(49)), LONG + " "]
ROWS = [(i, TEXTS[i % len(TEXTS)], ["web", "", None, "book"][i % 4]) for i in range(70)]
LABELS = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 70, 2)] + [(4, 1, 0), (None, 1, 1)]


def masks(rows):
    out = []
    for doc_id, text, part in rows:
        text = text or ""
        words = [w for w in text.translate({c: 32 for c in range(9, 14)}).split(" ") if w]
        fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), any(c in "#$%&*|" for c in text),
                 any((t or "") == text and i < doc_id for i, t, _ in rows)]
        out.append((doc_id, part or "", fails))
    return out


def test_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), set()
        for swap in [None, *neighbour_swaps(n)]:
            if swap is not None:
                order[swap], order[swap + 1] = order[swap + 1], order[swap]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n))) and len(neighbour_swaps(n)) == len(seen) - 1


def test_audit_equals_plain_counting(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, source string, part string").repartition(5)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    good, toxic = {i for i, q, _ in LABELS if q}, {i for i, _, t in LABELS if t}
    failed, want = masks(ROWS), {}
    for part in {p for _, p, _ in failed}:
        rows, by_filter = [r for r in failed if r[1] == part], dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = rows
            for step, name in enumerate(order, 1):
                i = FILTERS.index(name)
                gone = [r for r in left if r[2][i]]
                left = [r for r in left if not r[2][i]]
                by_filter[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[2][i] for r in rows) - len(gone), sum(r[2][i] and sum(r[2]) == 1 for r in rows),
                    len(good & {r[0] for r in gone}), len(toxic & {r[0] for r in gone})]
        for key in [k for k in want if k[0] == part]:
            want[key] = (*want[key], by_filter[key[1][key[2] - 1]])
    assert got == want


def test_null_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (1, "a", "s"), (1, "a", "s")], "doc_id long, text string, source string")
    rows = audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").collect()
    assert [(r.kept, r.removed) for r in rows] == [(4, 0)]
    assert audit_filters(docs.where("doc_id > 5"), labels).count() == 0
