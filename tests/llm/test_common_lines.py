import random
import re
from collections import Counter, defaultdict

from coverroute.llm import jobs
from coverroute.llm.common_lines import drop_common_lines
from tests.llm import texts


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_python(spark, tmp_path):
    data = texts.rows(extra=["a b c a b c", "a b a b a b a", "# * |\n# * |\n <>&"])
    got = texts.by_id(jobs.common_lines_job(spark, texts.write(spark, tmp_path, data)))
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        r, want = got[doc_id], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert r.base_failed == failed and r.kept == (not failed)


def test_common_lines_go_per_host_and_depleted_documents_are_marked(spark):
    banner = "Accept  all Cookies"
    data = [(i, f"{banner}\nown text number {i} is long enough to stay\n\nend {i}", "a") for i in range(6)]
    data += [(10, banner.upper() + "\nx", "a"), (11, banner, "b"), (12, None, "a"), (13, "", None)]
    data += [(20 + i, "one crawled page", "a") for i in range(9)]  # copies of one document
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in drop_common_lines(docs, max_documents=5).collect()}
    assert got[0].text == "own text number 0 is long enough to stay\n\nend 0" and not got[0].depleted
    assert got[10].text == "x" and got[10].depleted and got[10].lost_chars == len(banner)
    assert got[11].text == banner and got[12].text is None and got[13].text == ""
    assert got[20].text == "one crawled page" and len(got) == len(data)
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_the_limit_grows_with_the_host(spark):
    for size in (60, 4000):
        data = [(i, "\n".join([f"text number {i}", "subscribe to our letter" if i % 5 == 0 else "",
                               "see below" if i % 30 == 0 else ""])) for i in range(size)]
        docs = spark.createDataFrame(data, "doc_id long, text string").selectExpr("*", "'a' as source")
        left = "\n".join(r.text for r in drop_common_lines(docs).collect())
        assert "subscribe" not in left, size
        assert left.count("see below") == len(range(0, size, 30)), size


def test_removed_lines_match_plain_counts(spark):
    rng = random.Random(3)
    lines = ["Sign up  now", "SIGN up now ", "see also", "\tread more", "", "  ", "home", "about us today"]
    rows = [(i, "\n".join([*rng.sample(lines, rng.randint(0, 4)), *[f"line {rng.randrange(400)} of its own"] * rng.randint(0, 2)]),
             rng.choice(["a", "a", "b", None])) for i in range(500)]
    rows += [(1000 + i, *rows[7][1:]) for i in range(80)]  # copies of one document

    def key(line):
        return re.sub(r"[\x20\x09-\x0D]+", " ", line).strip(" ").lower()

    holders, hosts = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(key, text.split("\n"))):
            holders[host, line].add(text)
            hosts[host].add(text)
    common = {k for k, texts_ in holders.items() if len(texts_) > 20 and len(texts_) > 0.3 * len(hosts[k[0]])}
    assert 0 < len(common) < len(holders)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in drop_common_lines(docs, max_documents=20, max_share=0.3, max_lost=0.5).collect()}
    for i, text, host in rows:
        gone = [line for line in text.split("\n") if (host, key(line)) in common]
        left = "\n".join(line for line in text.split("\n") if (host, key(line)) not in common)
        lost = sum(map(len, gone))
        assert (got[i].text, got[i].lost_chars, got[i].depleted) == (left, lost, lost > 0.5 * len(text)), text
