"""The trial record schema and the constants shared by the analyses."""

from pyspark.sql.types import StringType, StructField, StructType

# Maps each field to its CSV header name, in export order.
HEADER_NAMES = {
    "nct_number": "NCT Number",
    "study_title": "Study Title",
    "acronym": "Acronym",
    "study_status": "Study Status",
    "conditions": "Conditions",
    "sponsor": "Sponsor",
    "collaborators": "Collaborators",
    "enrollment": "Enrollment",
    "funder_type": "Funder Type",
    "study_type": "Study Type",
    "start_date": "Start Date",
    "completion_date": "Completion Date",
}
FIELDS = tuple(HEADER_NAMES)
HEADER_LINE = ",".join(HEADER_NAMES.values())
RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in FIELDS])

# A line containing these names is treated as a header.
HEADER_MARKERS = (HEADER_NAMES["nct_number"], HEADER_NAMES["study_title"])

# Matches a well-formed NCT number. Any other value is not a valid trial identifier.
TRIAL_NUMBER_PATTERN = r"\ANCT\d+\z"

DATE_FIELDS = ("start_date", "completion_date")
CATEGORY_FIELDS = ("study_type", "study_status", "funder_type")

# Fields used by at least one of the four standard questions.
REQUIRED_FIELDS = (
    "study_type",
    "conditions",
    "start_date",
    "completion_date",
    "study_status",
)

# Sort key for a trial's updates, oldest to latest. Null timestamps sort first.
VERSION_ORDER = ("updated_at", "update_id")

# The status code of a completed trial, and the search terms that identify a diabetes trial.
COMPLETED = "COMPLETED"
DIABETES_TERMS = ("Diabetes", "diabetes")

# Categories with fewer rows than this are treated as data errors.
MIN_ROWS = 8

# Number of entries in a top-k ranking.
TOP_K = 10

# Dates outside these years, or more than fifty years apart, are typos or placeholders.
PLAUSIBLE_YEARS = (1950, 2075)
LONGEST_TRIAL_MONTHS = 600.0
