import random
import re

from fleetlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_search(rows, items, size=10):
    words = lambda text: WORD.findall((text or "").translate(LOWER))
    windows = []
    for item, text in items:
        found = words(text)
        width = min(size, len(found))
        windows += [(item, found[i:i + width]) for i in range(len(found) - width + 1) if width]
    out = []
    for doc_id, text in rows:
        doc, hit, held = words(text), set(), set()
        for item, window in windows:
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    held.add(item)
        out.append((doc_id, len(doc), len(hit), sorted(str(i) for i in held if i is not None)))
    return sorted(out, key=str)


def test_equals_searching_every_window(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abé1", k=rng.randint(1, 3))) for _ in range(60)]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, make(rng.randint(8, 30))) for i in range(12)]
    items += [(20, ["short", "item"]), (21, ["single"]), (22, []), (3, items[3][1]), (None, make(12)), (23, ["x"] * 14)]
    texts = [make(rng.randint(0, 60)) for _ in range(20)]
    for _, words in items:
        cut = rng.randint(0, 3)
        texts.append(make(rng.randint(0, 15)) + words[cut:] + make(rng.randint(0, 15)))
        texts.append(words[:9] + ["other"] + words[9:])
    texts += [["x"] * 30, items[0][1] * 3, ["SHORT!", "(item)"], ["item", "short"], ["Single"]]
    rows = [(i, ", ".join(t)) for i, t in enumerate(texts)] + [(90, None), (91, ""), (None, "a single one"), (0, ", ".join(texts[0]))]
    items = [(i, "\n".join(w).upper().replace("É", "é")) for i, w in items] + [(30, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = decontamination.contamination(docs, benchmark).drop("row_key")
    assert sorted(map(tuple, out.collect()), key=str) == by_search(rows, items)
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted((str(r.doc_id) for r in clean.collect())) == sorted(str(i) for i, _, hit, _ in by_search(rows, items) if not hit)
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in decontamination.contamination(docs, benchmark.limit(0)).collect()} == {0}
