import hashlib

from aircast.llm import credentials
from tests.llm.conftest import ODD_TEXTS

# All credentials here are made up for the tests.
KEY = "AKIA" + "EXAMPLE0" * 2
RANDOM = "q7ZrT2mLx9VbN4sKd8PwYc3H"


def listed(text):
    return ",".join(map(str, credentials.find(text)))


def test_base_parts():
    assert listed('Password: "abcdefghijkl" end') == "assign:0:23"
    assert listed("token=short") == ""
    # The short value uses up "token", so what follows is no match of its own.
    assert listed("secret=token=" + "a.b" * 5) == f"assign:0:{13 + 15}"
    assert listed("secret: token: abcdefghijklmnop") == ""
    assert listed(f"é {KEY} " + "0123456789abcdef") == "access:2:22,hex:23:39"
    assert listed("AKIASHORT 0123456789abcde") == ""
    assert listed("api_key=0123456789abcdef0") == "assign:0:25,hex:8:25"


def test_weak_parts_need_each_other():
    assert listed(f"token-like {RANDOM} alone") == ""
    assert listed("see https://db.example.com/x for more") == ""
    login = f"login: maria {RANDOM} at https://db.example.com/x"
    assert [s.kind for s in credentials.find(login)] == ["login", "random", "endpoint"]
    far = "login: maria " + "word " * 60 + RANDOM
    assert listed(far) == ""
    assert [s.kind for s in credentials.find(f"{KEY} and {RANDOM}")] == ["access", "random"]


def clean(text):
    return credentials.redact(text, credentials.find(text))


def test_tokens_with_dashes_and_underscores():
    token = "ghp_" + "aB3dE5gH7" * 4
    assert clean(f"login: maria {token} end") == "[login] [random] end"
    assert clean(f"login: maria {RANDOM}-x_{RANDOM}-tail end") == "[login] [random] end"
    assert clean(f"login: maria key={RANDOM} end") == "[login] key=[random] end"
    # A hexadecimal stretch inside a token does not save the rest of it.
    assert RANDOM not in clean(f"login: maria {RANDOM}0123456789abcdef{RANDOM}")


def test_passwords_in_addresses():
    url = "postgres://admin:Pa55word@db.example.com/x"
    assert listed(f"at {url} now") == "endpoint:3:45,login:14:19,password:20:28"
    assert clean(f"at {url} now") == "at [endpoint] now"
    assert clean("redis://:Pa55word@cache.example.com") == "redis://:[password]@cache.example.com"
    assert listed("see https://example.com:8080/a@b") == ""


def test_parts_of_one_settings_block():
    other = "".join(f"option_{k} = some plain value\n" for k in range(20))
    assert [s.kind for s in credentials.find(f"login = maria\n{other}key {RANDOM}\n")] == ["login", "random"]
    assert listed(f"login = maria\n\n{other}\nkey {RANDOM}\n") == ""
    inside = '{"login": "maria", "more": {' + '"a": {"b": 1}, ' * 30 + '"c": 2}, \n\n"key": "' + RANDOM + '"}'
    assert [s.kind for s in credentials.find(inside)] == ["login", "random"]
    assert listed(inside.replace("{", "(").replace("}", ")")) == ""


def test_distant_parts_are_not_linked():
    # Made-up texts: a user and an image far apart in one JSON text, and parts far apart in prose.
    people = '{"users": [{"login": "maria", "age": 5}], "pages": [' + '{"a": 1}, ' * 9000 + '], "images": [{"id": "' + RANDOM + '"}]}'
    assert listed(people) == ""
    assert listed('{"login": "maria", ' + '"a": 1, ' * 9000 + '"id": "' + RANDOM + '"}') == ""
    assert listed("login: maria\n" + "Plain prose goes on here, line by line.\n" * 1600 + RANDOM + "\n") == ""
    assert [s.kind for s in credentials.find('} {"login": "maria", "b": {}, ' + " " * 900 + '"id": "' + RANDOM + '"}')] == ["login", "random"]


def test_intervals_equal_all_pairs():
    spans = [credentials.Span(s, 0, s + n, "hex") for s, n in ((0, 5), (3, 40), (60, 2), (61, 1))]
    near = credentials._Intervals(spans)
    for start in range(80):
        for reach in (0, 4):
            want = any(s.start < start + 3 + reach and s.end > start - reach for s in spans)
            assert near.within(start, start + 3, reach) == want


def test_scan_and_redact(spark, docs):
    texts = [*ODD_TEXTS, f"a {KEY} b", "passwd = 0123456789abcdef0 x"]
    table = docs(texts).withColumnRenamed("lang", "spans")
    got = {r.doc_id: r for r in credentials.scan(table).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert all((got[i].spans, got[i].base_sha256) == ("", empty) for i in range(len(ODD_TEXTS)))
    last = got[len(texts) - 1]
    assert (last.n_assign, last.n_access, last.n_hex, last.spans) == (1, 0, 1, "assign:0:26,hex:9:26")
    assert last.base_sha256 == hashlib.sha256(last.spans.encode()).hexdigest()
    clean = credentials.redacted(table)
    assert clean.columns == table.columns
    after = {r.doc_id: r.text for r in clean.collect()}
    assert [after[i] for i in range(len(texts))] == [*ODD_TEXTS, "a [access] b", "[assign] x"]
    assert credentials.scan(table.limit(0)).count() == 0
