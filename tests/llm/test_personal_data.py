import random
import re

from pyspark.sql import functions as F

from ridgeline.llm.personal_data import BASE_KINDS, find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def passes_luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def expected_spans(text):
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, kind in enumerate(BASE_KINDS)
        for m in re.finditer(PATTERNS[kind], text or "")
        if confirmed(kind, m[0])
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def made_up_texts(n, seed=3):
    """Pieces that look like personal data, real ones among them, glued together at random."""
    rng = random.Random(seed)
    pieces = [
        "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (0)30 1234567", "+1", "10.0.0.255", "1.2.3.256", "7.8",
        "a.b%c@x-y.org", "@", "q@z", ".", "-", " ", "  ", "é", "\U0001f600", "_", "card", "1", "22", "000", "(", "\n", "\x01",
    ]
    return ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(n)]


def test_base_kinds_match_plain_patterns(make_docs, odd_rows):
    rows = [*odd_rows, *((k + 100, text) for k, text in enumerate(made_up_texts(3000)))]
    for row in find_personal_data(make_docs(rows)).collect():
        got = [(s["start"], s["end"], s["kind"]) for s in row["personal_data"] if s["kind"] in BASE_KINDS]
        assert got == expected_spans(row["text"]), row["text"]


def test_checksums_and_context_decide_the_other_kinds(make_docs):
    texts = {  # all made up for the test
        1: "IBAN GB82 WEST 1234 5698 7654 32 here", 2: "IBAN GB83 WEST 1234 5698 7654 32 here",
        3: "my card 4111 1111 1111 1112", 4: "part 4111 1111 1111 1112",
        5: "token: " + "0123456789abcdef" * 2, 6: "sum " + "0123456789abcdef" * 2,
    }
    got = {r["doc_id"]: [s["kind"] for s in r["personal_data"]] for r in find_personal_data(make_docs(texts.items())).collect()}
    assert got == {1: ["iban"], 2: [], 3: ["number"], 4: [], 5: ["secret"], 6: []}


def test_bank_accounts_end_where_their_country_has_it(make_docs):
    number = "GB82 WEST 1234 5698 7654 32"  # all numbers are made up or public examples
    texts = [
        f"{number} Please", f"{number} I paid", f"{number} BIC WESTGB2L", f"{number} 100 EUR", f"{number}.", f"é {number}",
        f"AT12 {number} A", f"{number} {number}", "NO93 8601 1117 947 OK", "MT84MALT011000012345MTLCAST001S X",
        f"{number}1", f"X{number}", "GB83 WEST 1234 5698 7654 32 Please",
    ]
    found = find_personal_data(make_docs(enumerate(texts))).withColumn("redacted", redact(F.col("text"), F.col("personal_data")))
    assert [r["redacted"] for r in found.orderBy("doc_id").collect()] == [
        "[IBAN] Please", "[IBAN] I paid", "[IBAN] BIC WESTGB2L", "[IBAN] 100 EUR", "[IBAN].", "é [IBAN]",
        "AT12 [IBAN] A", "[IBAN] [IBAN]", "[IBAN] OK", "[IBAN] X", *texts[-3:],
    ]


def test_redaction_leaves_the_rest(make_docs):
    docs = make_docs([(1, "é write to a@b.org or +49 30 1234567."), (2, None), (3, "nothing")])
    found = find_personal_data(docs.withColumn("personal_data", F.lit(1)))
    got = {r[0]: r[1] for r in found.select("doc_id", redact(F.col("text"), F.col("personal_data"))).collect()}
    assert got == {1: "é write to [EMAIL] or [PHONE].", 2: None, 3: "nothing"}


def test_long_runs_and_empty_table(make_docs):
    long = "1 " * 100_000 + "a" * 200_000 + "@"
    assert find_personal_data(make_docs([(1, long)])).first()["personal_data"] == []
    assert find_personal_data(make_docs([])).count() == 0
