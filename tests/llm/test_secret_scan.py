"""All credentials in this file are synthetic test data."""

import hashlib
import re
import time

import pytest

from runlens.llm import queries
from runlens.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.llm.corpus import documents, make_edge_case_rows, write_data_folder
from tests.support.compare import assert_same_rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
BASE_CASES = [
    f'é🎲 token = "{HEX}" and {ACCESS}, {ACCESS[:-1]} {HEX[:23]} {HEX[:24]} {HEX.upper()}',
    "PASSWORD : 'short' ApiKey=sixsix api_key\":\"a+b/c_d.e=f-g passwd\t=tabbed",
    "secret=token=abcdefg ſecret=notascii toKen=notascii",
    f"password=pw token:{ACCESS}{ACCESS}",
]
# Maps each text to the (kind, value) findings that only the lexer detects.
ASSIGNMENT_CASES = {
    'db_pass = "t0p$ecr3t!x"': [("literal", "t0p$ecr3t!x")],
    "password: str = 'p@ss w0rd#1'": [("literal", "p@ss w0rd#1")],
    '{"clientSecretValue": "Zx81!kq0Pw"}': [("literal", "Zx81!kq0Pw")],
    "config['private_key'] = `a1!b2@c3#d4`": [("literal", "a1!b2@c3#d4")],
    "export AWS_SECRET_ACCESS_KEY=Qq7!Ww8@Ee9": [("literal", "Qq7!Ww8@Ee9")],
    "<password>k9!Lm2#xx</password>": [("literal", "k9!Lm2#xx")],
    '<add key="ApiKey" value="n0t!r34l-key"/>': [("literal", "n0t!r34l-key")],
    '#define WIFI_PASSPHRASE "c0rrect!horse"': [("literal", "c0rrect!horse")],
    "tool --password hunter2!x --verbose": [("literal", "hunter2!x")],
    'os.getenv("DB_PASSWORD", "f4llb@ck99")': [("literal", "f4llb@ck99")],
    'dsn = "Server=db;Pwd=x7!yy88z;Port=1"': [("literal", "x7!yy88z")],
    'a = "Zq81!kk0"\nb = a\nauth_token_value = b': [("propagated", "Zq81!kk0")],
    'x = "Zq8!"\ny = "1kk#"\napi.key = x + y + "9"': [
        ("propagated", "Zq8!"),
        ("propagated", "1kk#"),
        ("literal", "9"),
    ],
    'v = "old!value1"\nv = "new!value2"\npwd = v\nv = "later!3xx"': [
        ("propagated", "new!value2")
    ],
    "db.pwd=${shared}\nshared=Mm4!nn5@": [("propagated", "Mm4!nn5@")],
    "env:\n  - name: DB_PASSWORD\n    value: 'k8s!v4lue'": [("literal", "k8s!v4lue")],
    '{"Key":"api_key","Value":"t4g!v4lue"}': [("literal", "t4g!v4lue")],
    "private_key: |\n  bWFkZS11cA\n  Zm9yLXRlc3Q\nport: 1": [
        ("literal", "bWFkZS11cA\n  Zm9yLXRlc3Q")
    ],
    "app.ini: |-\n  user=me\n  pwd=n3sted!pw\n": [("literal", "n3sted!pw")],
    "shared: &main Yy7!anch0r\ndb_pass: *main": [("propagated", "Yy7!anch0r")],
    "password: &main 'Yy7!anch0r'": [("propagated", "Yy7!anch0r")],
    'source.setPassword("s3tter!pw")': [("literal", "s3tter!pw")],
    'settings.setProperty("pwd", "pr0p!erty")': [("literal", "pr0p!erty")],
    'pwd = new String("wr4pped!1"); auth = SecretStr("wr4pped!2")': [
        ("literal", f"wr4pped!{n}") for n in (1, 2)
    ],
    'pwd = os.getenv("DB", "f4llb@ck99")': [("literal", "f4llb@ck99")],
    'pwd = os.environ.get("DB_PASSWORD", "f4llb@ck99")': [("literal", "f4llb@ck99")],
    'pwd = os.getenv("S3_SECRET_2")\npwd = input("Password#2:")\nform.setPasswordHint("1st-pet!x")': [],
    'greeting = "Zq81!kk0"\ncompass = "n0rth!w3st"': [],
    'password_file = "/etc/app/pw!1"\ntoken_count = "1,000,000"': [],
    'pwd = "<your password>"\npwd = "********"\npwd = read_line(1)\npwd = "${UNSET}"': [],
    "a = b\nb = a\npwd = a\nif pwd == 'x1!y2@z3#'": [],
}


def reference_base_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
    candidates = [
        ("assign", [match.span() for match in assignments if len(match[2]) >= 6], 6),
        ("access", [match.span() for match in re.finditer("AKIA[A-Z0-9]+", text)], 20),
        ("hex", [match.span() for match in re.finditer("[0-9a-f]+", text)], 24),
    ]
    spans = [
        (kind, start, end)
        for kind, matches, min_length in candidates
        for start, end in matches
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_findings_counts_and_hashes_base_findings(spark, sample_rows, tmp_path):
    rows = [
        *sample_rows,
        *enumerate([*BASE_CASES, "filler " * 500_000 + BASE_CASES[0]], 5000),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        spans = reference_base_spans(text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(
            ":".join(map(str, finding[:3])) for finding in scan_text(text or "")
        )
        expected.append((doc_id, *counts, digest, serialized_spans))
    assert_same_rows(
        queries.secret_findings(spark, write_data_folder(tmp_path, documents=rows)),
        expected,
    )


def test_assignment_span_covers_full_match_but_only_value_is_redacted(spark, tmp_path):
    rows = [(1, f'🎲 Token = "{HEX}"'), (2, f"{ACCESS}TOKEN=sixsix")]
    expected_spans = ["assign:2:43,hex:11:43", "access:0:25,assign:20:32"]
    actual_df = queries.secret_findings(
        spark, write_data_folder(tmp_path, documents=rows)
    ).select("base_sha256", "spans")
    assert_same_rows(
        actual_df,
        [
            (hashlib.sha256(spans.encode()).hexdigest(), spans)
            for spans in expected_spans
        ],
    )
    redacted_rows = [('🎲 Token = "[REDACTED]"',), ("[REDACTED]=[REDACTED]",)]
    assert_same_rows(
        redact_secrets(documents(spark, rows)).select("text"), redacted_rows
    )


@pytest.mark.parametrize(("text", "expected"), ASSIGNMENT_CASES.items())
def test_detects_literals_assigned_or_propagated_to_sensitive_names(text, expected):
    lexer_findings = [
        finding
        for finding in scan_text(text)
        if finding[:3] not in reference_base_spans(text)
    ]
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in lexer_findings
    ] == expected


def test_prefilter_has_no_false_negatives(spark):
    rows = list(enumerate([*ASSIGNMENT_CASES, *BASE_CASES]))
    expected = [
        (doc_id, [finding._asdict() for finding in scan_text(text)])
        for doc_id, text in rows
    ]
    assert_same_rows(
        find_secrets(documents(spark, rows)).select("doc_id", "secrets"), expected
    )


def test_redaction_masks_only_findings(spark):
    rows = [
        (1, f'é token = "{HEX}"; a = "Zq81!kk0"; pwd = a; {ACCESS}.'),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df)
    redacted_text = 'é token = "[REDACTED]"; a = "[REDACTED]"; pwd = a; [REDACTED].'
    assert redacted_df.columns == docs_df.columns and not scan_text(redacted_text)
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(1, redacted_text), *make_edge_case_rows()],
    )


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        "pwd = x + ",
        '\\"',
        "a.",
        'x = x + "ab"\npwd = x\n',
        "<a>",
        '"${',
        "a: ",
        " pwd: |\n",
        "setA(",
        "key: &a ",
    ],
)
def test_repetitive_texts_are_scanned_in_linear_time(piece):
    start_time = time.process_time()
    scan_text('pwd = "' + piece * 30_000)
    assert time.process_time() - start_time < 10
