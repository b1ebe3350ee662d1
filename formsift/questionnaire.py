"""Column names of the developer questionnaire, grouped by purpose."""

RESPONDENT = "respondent"
COUNTRY = "country"
ROLES = "devtype"
EXPERIENCE = "yearscoding"
MAJOR = "undergradmajor"
EDUCATION_TYPES = "educationtypes"
LANGUAGES = "languageworkedwith"
SALARY = "convertedsalary"
HOURS = "weeklyhours"
MINUTES = "completionminutes"

# Wave columns other than the questions every respondent is expected to answer.
METADATA_COLUMNS = (RESPONDENT, "remarks", MINUTES)

# Answer columns selected for analysis, in output order.
ANSWER_COLUMNS = (
    "country",
    "devtype",
    "employment",
    "yearscoding",
    "age",
    "gender",
    "jobsatisfaction",
    "undergradmajor",
    "educationtypes",
    "languageworkedwith",
    "convertedsalary",
)
SELECTED_COLUMNS = (RESPONDENT, *ANSWER_COLUMNS)

# A response is unusable if any of these columns is missing a value.
CRITICAL_COLUMNS = ("country", "devtype", "employment")

# Grouping keys that define a peer group, most informative first.
PEER_KEYS = ("country", "devtype", "employment", "yearscoding", "age")

# Single-choice questions: those selected for analysis, then the remaining background questions.
SINGLE_CHOICE_COLUMNS = (
    "country",
    "employment",
    "yearscoding",
    "age",
    "gender",
    "jobsatisfaction",
    "undergradmajor",
)
BACKGROUND_COLUMNS = (
    "hobby",
    "opensource",
    "student",
    "formaleducation",
    "companysize",
)

# Each technology family has two columns: currently used and wanted next.
TECHNOLOGY_FAMILIES = ("database", "framework", "language", "platform")
USED_COLUMNS = {family: f"{family}workedwith" for family in TECHNOLOGY_FAMILIES}
WANTED_NEXT_COLUMNS = {family: f"{family}wantednext" for family in TECHNOLOGY_FAMILIES}

# Multi-select questions, stored as ';'-delimited strings.
MULTI_VALUE_COLUMNS = (
    ROLES,
    EDUCATION_TYPES,
    *USED_COLUMNS.values(),
    *WANTED_NEXT_COLUMNS.values(),
)

# Sort keys for a respondent's submissions, oldest to newest; null timestamps sort first.
SUBMISSION_ID = "submission_id"
SUBMISSION_ORDER = ("submitted_at", "received_at", SUBMISSION_ID)
