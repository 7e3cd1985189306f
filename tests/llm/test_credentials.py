"""Secrets in made-up texts: strong patterns, and weak parts only in company."""

import random
import re
import time

from lograft.llm import credentials

# All credentials here are made up for the test.
KEY = "AKIA" + "Z7" * 8
RANDOM = "tR4" + "mX9q" * 6


def kinds(text):
    strong = credentials.strong_spans(text)
    return [k for k, _, _ in strong], [k for k, _, _ in credentials.linked_spans(text, strong)]


def test_strong_spans_equal_plain_patterns():
    texts = ["token: token: abcdef", 'API_KEY = "abc123"', "secret=abc", f"{KEY} {KEY[:19]} x{KEY}0", "a" * 24 + "g" + "0" * 23,
             "Passwd:'hunter22' é password=ſecret1", f"é token={KEY} " + "0f" * 20, ""]
    patterns = {"assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    for text in texts:
        plain = [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text)
                 if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]]
        assert credentials.strong_spans(text) == sorted(plain, key=lambda s: s[1]), text


def test_weak_parts_need_each_other():
    assert kinds(f"see {RANDOM} there") == ([], [])
    assert kinds("login: alice") == ([], [])
    assert kinds(f"login: alice\nuse {RANDOM}") == ([], ["login", "key"])
    assert kinds(f"login: alice {'word ' * 60} {RANDOM}") == ([], [])
    assert kinds(f"{KEY} and {RANDOM}") == (["access"], ["key"])
    assert kinds(f"postgres://db.example/x password=abcdef12") == (["assign"], ["address"])
    assert kinds("https://a.example/ https://b.example/") == ([], [])


def test_secrets_inside_addresses():
    # All addresses and credentials are made up for the test.
    for text, clean in [
            (f"at postgres://admin:{RANDOM}@db.example/x now", "at postgres://<login>:<key>@<address> now"),
            ("redis://:p@ss-w0rd@cache.example:6379", "redis://:<key>@<address>"),
            (f"https://{RANDOM}@git.example/a.git", "https://<key>@<address>"),
            (f"https://a.example/v1?x=1&sig={RANDOM}%3D&y=2", "<address>?x=1&sig=<key>&y=2"),
            (f"ftp://bob:hunter22@a.example/?token={RANDOM}", "ftp://<login>:<key>@<address>?<assign>"),
            ("https://a.example:80/@bob?page=2 ssh://git@b.example/c", "https://a.example:80/@bob?page=2 ssh://git@b.example/c")]:
        assert credentials.redacted(text) == clean


def test_tables(spark):
    text = f"é {KEY} with {RANDOM}."
    docs = spark.createDataFrame([(1, text, 2), (1, text, 2), (2, None, 0), (None, "", 0), (3, "plain " * 50000, 1)],
                                 "doc_id bigint, text string, strong int")
    found = {r.doc_id: r for r in credentials.find_secrets(docs).collect()}
    assert [text[s.start:s.end] for s in found[1].strong + found[1].linked] == [KEY, RANDOM]
    assert not any(found[i].strong or found[i].linked for i in (2, None, 3))
    clean = credentials.without_secrets(docs)
    assert clean.schema == docs.schema
    assert sorted(r.text or "" for r in clean.collect())[-2:] == ["é <access> with <key>."] * 2
    assert credentials.find_secrets(docs.limit(0)).count() == 0


def test_time_grows_with_the_text():
    """Made-up text without white space, and one address."""
    def seconds(n):
        text = "密码文本" * n + " https://user:Xk29fLq81mZpTr5WcVb7@db.example/x"
        begin = time.process_time()
        assert credentials.linked_spans(text, credentials.strong_spans(text))
        return time.process_time() - begin
    assert seconds(100_000) < 2


def test_linked_parts_are_those_with_a_partner_nearby():
    """Made-up logins and keys, against comparing every login with every key."""
    rng = random.Random(4)
    for _ in range(60):
        text, logins, keys = "", [], []
        for _ in range(rng.randrange(1, 9)):
            text += " word" * rng.choice([1, 3, 30, 60]) + " "
            kind, part = rng.choice([(logins, "user=someone"), (keys, "Ab1" + "xY9" * 7)])
            kind.append((len(text), len(text) + len(part)))
            text += part
        expected = {("login", *a) for a in logins for b in keys if max(a[0], b[0]) - min(a[1], b[1]) <= credentials.SCOPE}
        expected |= {("key", *b) for a in logins for b in keys if max(a[0], b[0]) - min(a[1], b[1]) <= credentials.SCOPE}
        assert set(credentials.linked_spans(text, [])) == expected
