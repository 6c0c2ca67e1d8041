"""Text operators against brute force, exact round trips and planted cases. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from vaultline.llm.contamination import drop_contaminated, find_contamination
from vaultline.llm.mixing import mix_documents, mix_report
from vaultline.llm.near_text import near_duplicates
from vaultline.llm.private_data import mask_private_data, private_data_report
from vaultline.llm.secrets import secrets_report

DOCS = "doc_id long, text string"


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def _components(texts):
    sets = {k: _shingles(t) for k, t in texts.items()}
    label = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in texts}


def test_near_duplicates_equal_all_pairs(spark, prose):
    base = prose(1).split()
    texts = {0: " ".join(base), 1: " ".join(base).upper(), 2: None, 3: "", 4: " \n ", 5: "one two", 6: "One  two", 7: prose(2)}
    for i in range(40):  # a group in which copies are closer to the base than to each other
        words = list(base)
        words[5 + i] = f"changed{i}"
        if i % 3 == 0:
            words[(i * 7) % 60] = f"again{i}"
        texts[100 + i] = " ".join(words)
    texts[200] = prose(3, 30_000)
    texts[201] = texts[200] + " more words at the end"
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("node", F.lit("clashes"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == _components(texts)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_inside_a_large_template_family(spark, prose):
    base, texts = prose(20, 164).split(), {}
    rng = random.Random(5)
    for i in range(0, 300, 2):  # twins that share a change; apart from that, all differ in about as many words
        places = rng.sample(range(5, 160), 5)
        for twin in (i, i + 1):
            words = list(base)
            for k in [places[0], *places[1 + twin % 2 * 2:3 + twin % 2 * 2]]:
                words[k] = f"twins{i}" if k == places[0] else f"own{twin}x{k}"
            texts[twin] = " ".join(words)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates(spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    assert got == _components(texts)


# The plain forms of the patterns, as a reader would write them down.
PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _personal(text):
    out = []
    for kind, pattern in PERSONAL.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if ((kind == "ip" and max(map(int, m[0].split("."))) > 255) or (kind == "phone" and not 8 <= len(digits) <= 15)
                    or (kind == "card" and not (16 <= len(digits) <= 19 and _luhn(digits)))):
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_private_data_equals_plain_patterns(spark):
    texts = ["a@b.co_x@c.de, a@b@c.de 1.2.3.4.5.6.7.8 256.1.1.1 000.0.0.01", "4111 1111 1111 1111 x 4111-1111-1111-1111-1",
             None, "", "+49 (30) 123-4567- é +1 2", "1 " * 30_000, "a" * 200_000, "a@b.c " * 3000, "😀 x@y.zz 5 -4111111111111111"]
    rows = private_data_report(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    for r in rows:
        assert r["base_sha256"] == hashlib.sha256(_personal(texts[r["doc_id"]]).encode()).hexdigest(), r["doc_id"]
    assert len(rows) == len(texts)


def test_masking_and_checksums(spark):
    good, bad = "bank DE89 3704 0044 0532 0130 00 end", "bank DE88 3704 0044 0532 0130 00 end"
    docs = spark.createDataFrame([(1, "to é@ x@y.zz now"), (2, good), (3, bad), (4, None), (5, "clean text")], DOCS)
    assert dict(mask_private_data(docs).collect()) == {
        1: "to é@ [EMAIL] now", 2: "bank [IBAN] end", 3: bad, 4: None, 5: "clean text"}


def test_weak_secrets_need_a_complementary_part(spark):
    weak = "aB3dE5gH7jK9mN1pQ3sT5vX7zA9cD1fG3hJ5kL7n"
    texts = [weak, f"user=bob {weak}", f"https://db.example.com {'x ' * 150}{weak}", None, "",
             "Token: secret: abcdefgh token=ab PASSWD='x.y=zzzz'", "0123456789abcdef" * 3000, "AKIA" + "A" * 16]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1])], DOCS)
    rows = secrets_report(docs).collect()
    spans = {r["doc_id"]: r["spans"] for r in rows}
    assert spans == {0: "", 1: "linked:9:49", 2: "", 3: "", 4: "", 5: "assign:0:13,assign:33:49", 6: "hex:0:48000", 7: "access:0:20"}
    assert len(rows) == len(texts) + 1


def test_weak_secrets_of_any_length_after_a_name(spark):
    weak = "aB3dE5gH7jK9mN1pQ3sT5vX7zA9cD1fG3hJ5kL7n"  # made up for the test, as are the names
    access, long = "AKIA" + "A" * 16, weak * 2 + "aB3dE5=="
    texts = [f"{access} PROD_AWS_SECRET_ACCESS_KEY={weak}", f"{access} AccountKey={long};", f"{access} {long}",
             f"{weak * 30} {access}", f"{access} {weak * 30}", f"{access} {weak * 30} {access}", weak * 30]
    spans = {r["doc_id"]: re.findall(r"linked:\d+:\d+", r["spans"])
             for r in secrets_report(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert spans == {0: ["linked:48:88"], 1: ["linked:32:120"], 2: ["linked:21:109"], 3: ["linked:0:1200"],
                     4: ["linked:21:1221"], 5: ["linked:21:1221"], 6: []}


def test_contamination_finds_edited_copies(spark, prose):
    item = prose(7, 40)
    edited = item.upper().split()
    edited[10], edited[25] = "changed", "too"
    texts = [f"{prose(8)} {item} {prose(9)}", " ".join(edited), prose(10), None, "", prose(11, 20_000) + " " + item]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("item_id", F.lit("clashes"))
    bench = spark.createDataFrame([(1, item), (2, prose(12, 40)), (3, None), (4, "a b"), (1, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_contamination(docs, bench).collect()}
    assert set(found) == {(0, 1), (1, 1), (5, 1)} and found[0, 1] == 1.0 and 0.8 < found[1, 1] < 1
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, bench).collect()) == [2, 3, 4]
    assert find_contamination(docs, bench.limit(0)).count() == 0


def test_contamination_finds_copies_with_changes_all_over(spark, prose):
    items = {i: prose(100 + i, 40) for i in range(20)}
    items[20] = prose(120, 12)
    docs = []
    for i, item in items.items():
        words = item.split()
        every = [4, 5, 6][i % 3] if i < 20 else 3
        for k in range(every - 1, 9 if i == 20 else 40, every):
            words[k] = f"changed{k}"
        docs.append((i, f"{prose(200 + i)} {' '.join(words)} {prose(300 + i)}"))
    docs += [(1000 + i, prose(400 + i)) for i in range(5)]
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_contamination(spark.createDataFrame(docs, DOCS), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in items]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7), ["a", "b", "c", None][min(i % 10, 3)]) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    got = mix_report(docs).collect()
    source = {i: s for i, _, s in rows}
    taken, target = {}, {}
    for r in got:
        assert r["taken"] <= 2 * r["size"] and r["size"] == r["doc_id"] % 7
        taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 14 for s in target), (taken, target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in got)) < 1e-6 * len(got)
    assert sorted(got) == sorted(mix_report(docs.repartition(5)).collect())
    assert mix_documents(docs).count() == sum(r["taken"] > 0 for r in got)
    assert mix_report(docs.limit(0)).count() == 0
