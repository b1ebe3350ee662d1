"""Small synthetic tables that cover the edge cases their schemas allow.

Low cardinality makes ties common. A third of the responses are duplicates of one row, and IDs can
be duplicated or negative. Some CSV lines are deliberately malformed.
"""

import csv
import io
import random
import unicodedata
from datetime import UTC, datetime, timedelta

from tests.support import SCHEMAS

_LANGUAGES = ["C", "C#", "C++", "Fjörd", "紡ぎ", "𝔸lgo", "Ｗide"]
CHOICES = {
    "hobby": ["Yes", "No"],
    "opensource": ["Yes"],
    "country": [
        "Avia",
        "São Belo",
        "Île d'Or",
        "Nå",
        "Cost ${x}\\y",
        "Nowhere, Free State of",
    ],
    "student": ["No", "Yes, evenings"],
    "employment": ["Employed", "Freelance"],
    "formaleducation": ["School", "Degree", "DEGREE"],
    "undergradmajor": ["Computing", "Arts", 'The "other" one'],
    "companysize": ["1-9", "10+"],
    "yearscoding": ["0-2 years", "3-5 years"],
    "jobsatisfaction": ["Unhappy", "Neutral", "Happy"],
    "gender": ["Man", "Woman", "woman"],
    "age": ["Under 20", "20 to 24"],
    "devtype": ["Tester", "Admin", "Founder (owner, etc.)"],
    "educationtypes": ["Self-study", "Class", "Camp"],
    "languageworkedwith": _LANGUAGES,
    "languagewantednext": [*_LANGUAGES[1:], "Newspeak"],
    "databaseworkedwith": ["Vault", "Rows"],
    "databasewantednext": ["Rows", "Vault"],
    "platformworkedwith": ["Vault", "Cloud"],
    "platformwantednext": ["Vault", "Cloud"],
    # More choices than fit in a single bitset word.
    "frameworkworkedwith": [f"Frame {i:02}" for i in range(70)],
    "frameworkwantednext": [f"Frame {i:02}" for i in range(70)],
}
_SINGLE_CHOICE_COLUMNS = list(CHOICES)[:12]
_MISSING_VALUES = [
    *[None, "", "  ", "NA", "NA", " na ", "nA"],
    *["N/A", "NaN", "null", "-", "Unknown", "0", "NA\t"],
]
_SALARIES = [
    *[
        "0",
        "-5",
        " 48000 ",
        "+39000",
        "7.5E4",
        ".5",
        "5.",
        "1e999",
        "Infinity",
        "inf",
        "52,000",
    ],
    *["5d", "0x1p3", "40000\n", "1.2.3", "about 40k", "9000000", "\xa0"],
]
_REMARKS = [
    *['say "hi", then', "two\nlines", "back\\slash\\", '"'],
    *["🙂", " padded ", "#1", "\t", "x" * 5000],
]
_EXPORT_HEADER = (
    "respondent,hobby,country,employment,undergradmajor,devtype,yearscoding,jobsatisfaction,"
    "educationtypes,weeklyhours,convertedsalary,languageworkedwith,gender,age,completionminutes,"
    "remarks"
)
_SHARD_HEADER = (
    "country,devtype,employment,yearscoding,age,respondent,gender,jobsatisfaction,undergradmajor,"
    "educationtypes,languageworkedwith,convertedsalary"
)


def _generate_item(rng: random.Random, column: str) -> str:
    choice = rng.choice(CHOICES[column][-9:])
    dirty_variants = [
        f" {choice}  ",
        choice.upper(),
        f"{choice}\t",
        unicodedata.normalize("NFD", choice),
    ]
    return (
        rng.choice([*dirty_variants, "Write-in", "", " NA"])
        if rng.random() < 0.1
        else choice
    )


def _generate_answer(rng: random.Random, column: str) -> str | None:
    if rng.random() < (0.3 if column == "languageworkedwith" else 0.12):
        return rng.choice(_MISSING_VALUES)
    if column == "convertedsalary":
        return (
            rng.choice(_SALARIES)
            if rng.random() < 0.3
            else str(rng.randrange(30, 60) * 1000)
        )
    if column == "remarks":
        return rng.choice(_REMARKS)
    max_items = (
        1
        if column in _SINGLE_CHOICE_COLUMNS
        else 5 if column.startswith("language") else 2
    )
    return ";".join(
        _generate_item(rng, column)
        for _ in range(rng.choice([1, rng.randint(1, max_items)]))
    )


def _generate_response(rng: random.Random) -> dict:
    return {
        "respondent": rng.randrange(-50, 500),
        "weeklyhours": rng.choice([None, 0, -1, 40, 999]),
        "completionminutes": rng.choice([None, 3.5, 1e-7, 120.25]),
        **{
            name: _generate_answer(rng, name)
            for name in [*CHOICES, "convertedsalary", "remarks"]
        },
    }


def generate_responses(rng: random.Random, count: int) -> list[dict]:
    """Generate responses with duplicates, revisions and resubmissions under different IDs."""
    rows = [_generate_response(rng) for _ in range(count)]
    rows += [row | {"gender": None} for row in rows[:10]]
    rows += [row | {"respondent": 1000 + i % 7} for i, row in enumerate(rows[:12] * 2)]
    skewed_answers = {
        name: choices[1 % len(choices)] for name, choices in CHOICES.items()
    }
    rows += [
        _generate_response(rng) | skewed_answers | {"convertedsalary": "41000"}
    ] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def feed(rng: random.Random, count: int) -> list[dict]:
    """Generate submissions with revisions, tied and null timestamps, and duplicate deliveries."""
    start = datetime(2024, 2, 5, tzinfo=UTC)
    rows = []
    for submission_id in range(count):
        sent_at = start + timedelta(hours=11 * rng.randrange(6))
        delay = timedelta(seconds=rng.choice([-30, 0.25, 3600, 3600.000001, 200_000]))
        timestamps = {
            "submitted_at": rng.choice([None, sent_at, sent_at, sent_at]),
            "received_at": sent_at + delay,
        }
        respondent_id = rng.choice(
            [7, rng.randrange(470, 530), rng.randrange(470, 530)]
        )
        rows.append(
            _generate_response(rng)
            | timestamps
            | {"submission_id": submission_id, "respondent": respondent_id}
        )
    rows += rows[:20] + rows[:1] * (count // 2)
    rng.shuffle(rows)
    return rows


def _to_csv_text(records: list[list], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def _generate_csv_lines(
    rng: random.Random, header: str, sizes: dict[str, int]
) -> list[dict]:
    lines = []
    for file_name, size in sizes.items():
        data_lines = []
        for row in generate_responses(rng, size):
            row = row | {"remarks": (row["remarks"] or "").replace("\n", " ")}
            salaries = [None, "NA", "0", " 7e3", "41000.5", "38000", "5e4"]
            row["convertedsalary"] = rng.choice(salaries)
            if rng.random() < 0.1:
                field = rng.choice(["respondent", "weeklyhours", "completionminutes"])
                row[field] = rng.choice(
                    [None, " 12 ", "+3", "1.5", "3000000000", "NaN", "9" * 20]
                )
            line = _to_csv_text(
                [[row[name] for name in header.split(",")]]
            ).removesuffix("\n")
            truncated = line[: rng.randrange(len(line))]
            malformed = [truncated, f"{line},x", line.replace(",,", ',"",'), "", " "]
            data_lines.append(rng.choice(malformed) if rng.random() < 0.3 else line)
        for line_no, text in enumerate([header, *data_lines], start=1):
            lines.append(
                {"file_name": file_name, "line_no": line_no, "line_text": text}
            )
    rng.shuffle(lines)
    return [line | {"line_id": i} for i, line in enumerate(lines)]


def _generate_upload(rng: random.Random) -> str:
    names = [*_EXPORT_HEADER.split(","), "country", "Age", " gender", "odd, name"]
    header = rng.sample(names, rng.randint(2, len(names)))
    line_end = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "\ufeff"])
        + rng.choice(["", line_end])
        + _to_csv_text([header], line_end)
    )
    for _ in range(rng.randrange(4)):
        fields = [_generate_response(rng).get(name, "?") for name in header]
        fields[rng.randrange(len(fields))] = rng.choice([*_REMARKS, "a\r\n\r\nb"])
        record = rng.choice([fields, fields, fields[:2], [*fields, "surplus"]])
        text += _to_csv_text([record], line_end) + rng.choice(
            ["", "", line_end, f"  {line_end}"]
        )
    return rng.choice([text, text.rstrip("\r\n")])


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate all tables for a data directory, keyed by table name."""
    rng = random.Random(seed)
    salaries = [None, float("nan"), float("inf"), 0.0, -3.0, 40000.0, 52000.5, 61000.0]
    uploads = ["", "\ufeff", "\r\n", *[_generate_upload(rng) for _ in range(60)]]
    export_sizes = {"a.csv": 150, "b [1].csv": 40, "c.txt": 5, "d.csv": 0}
    shard_sizes = {
        "a.csv": 40,
        "a.csv.tmp": 9,
        "_b.csv": 9,
        "c.CSV": 9,
        "../d.csv": 9,
        "e.csv": 0,
    }
    questions = [*SCHEMAS["survey_responses"].names[1:], "followup", "Respondent"]
    choice_rows = [
        {"column_name": column, "choice_no": 2 * i + 1, "choice": choice}
        for column, choices in CHOICES.items()
        for i, choice in enumerate(choices)
    ]
    return {
        "survey_responses": generate_responses(rng, 600),
        "survey_prior_wave": [
            row | {"convertedsalary": rng.choice(salaries), "hobby": "NA"}
            for row in generate_responses(rng, 80)
        ],
        "response_feed": feed(rng, 150),
        "raw_csv_lines": _generate_csv_lines(rng, _EXPORT_HEADER, export_sizes),
        "shard_csv_lines": _generate_csv_lines(rng, _SHARD_HEADER, shard_sizes),
        "upload_files": [
            {"file_id": i, "file_name": "answers.csv", "csv_text": text}
            for i, text in enumerate(uploads)
        ],
        "survey_questions": [
            {"column_name": name, "question_text": rng.choice([None, "Why?\nSay it."])}
            for name in questions
        ],
        "answer_choices": [row | {"choice_id": i} for i, row in enumerate(choice_rows)],
    }
