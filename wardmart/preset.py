"""The admissions preset: column names, domains, patterns and thresholds of the worked example.

Operators take these as arguments with these values as defaults, so another extract with the same
shape can be described by a different preset.
"""

from __future__ import annotations

# Lineage columns carried by every extract row.
LINEAGE = ("source_file", "line_no")
RECEIVED_AT = "received_at"

# The 15 data columns of the extract, in file order.
DATA_COLUMNS = (
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "insurance_provider",
    "billing_amount",
    "room_number",
    "admission_type",
    "discharge_date",
    "medication",
    "test_results",
)

TEXT_COLUMNS = (
    "name",
    "gender",
    "blood_type",
    "medical_condition",
    "doctor",
    "hospital",
    "insurance_provider",
    "admission_type",
    "medication",
    "test_results",
)
INT_COLUMNS = ("age", "room_number")
DOUBLE_COLUMNS = ("billing_amount",)
DATE_COLUMNS = ("date_of_admission", "discharge_date")
NUMERIC_COLUMNS = ("age", "billing_amount", "room_number")

CATEGORICAL_COLUMNS = (
    "gender",
    "blood_type",
    "medical_condition",
    "insurance_provider",
    "admission_type",
    "medication",
    "test_results",
)

# Free-text name columns whose white space and capitalisation are profiled, in report order.
TEXT_QUALITY_COLUMNS = ("name", "doctor", "hospital")

# Columns that identify a suspected repeat admission of the same patient.
NEAR_DUPLICATE_KEYS = ("name", "date_of_admission", "doctor", "hospital")

# Allowed values of the categorical columns (exact text, case included).
DOMAINS = {
    "gender": ("Male", "Female"),
    "blood_type": ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"),
    "medical_condition": ("Arthritis", "Asthma", "Cancer", "Diabetes", "Hypertension", "Obesity"),
    "admission_type": ("Elective", "Emergency", "Urgent"),
    "medication": ("Aspirin", "Ibuprofen", "Lipitor", "Paracetamol", "Penicillin"),
    "test_results": ("Abnormal", "Inconclusive", "Normal"),
    "insurance_provider": ("Aetna", "Blue Cross", "Cigna", "Medicare", "UnitedHealthcare"),
}

# Display names used in check names, e.g. V08_DOMAIN_Blood Type.
DISPLAY_NAMES = {
    "name": "Name",
    "age": "Age",
    "gender": "Gender",
    "blood_type": "Blood Type",
    "medical_condition": "Medical Condition",
    "date_of_admission": "Date of Admission",
    "doctor": "Doctor",
    "hospital": "Hospital",
    "insurance_provider": "Insurance Provider",
    "billing_amount": "Billing Amount",
    "room_number": "Room Number",
    "admission_type": "Admission Type",
    "discharge_date": "Discharge Date",
    "medication": "Medication",
    "test_results": "Test Results",
}

# Regular expressions of the name rules (Java syntax, matched case-insensitively).
# Honorific prefix at the very start of a patient or doctor name, followed by white space.
PREFIX_WORDS = r"Mr\.?|Mrs\.?|Ms\.?|Dr\.?|Miss"
# Generational suffix at the very end of a patient name, preceded by white space.
NAME_SUFFIX_WORDS = r"Jr\.?|Sr\.?|II|III|IV"
# Professional title at the very end of a doctor name, preceded by white space.
DOCTOR_TITLE_WORDS = r"MD|DVM|PhD|Jr\.?|Sr\.?"

# Case-sensitive token lists used by the text-pattern profile.
PROFILE_PREFIX_TOKENS = ("Mr.", "Mrs.", "Ms.", "Dr.", "Miss")
PROFILE_DOCTOR_SUFFIX_TOKENS = ("MD", "DVM", "PhD", "Jr.", "Sr.")
# Doctor titles counted, in any case, by the before/after comparison.
EMBEDDED_TITLE_TOKENS = ("md", "dvm", "phd")

# Age bands: right-closed (lower, upper] intervals and their labels.
AGE_BANDS = ((0, 17, "13-17"), (17, 30, "18-30"), (30, 45, "31-45"), (45, 60, "46-60"), (60, 75, "61-75"), (75, 100, "76-89"))
AGE_BAND_ORDER = tuple(label for _, _, label in AGE_BANDS)
BILLING_BANDS = ("Low", "Medium", "High", "Very High")

LOW_BILLING_LIMIT = 100.0
ABNORMAL_RESULT = "Abnormal"

# Minimums of the checks (those of the original 55,500-row workload).
MIN_CLEAN_ROWS = 54000
MIN_FACT_ROWS = 54000
MIN_DIM_ROWS = {
    "dim_date": 1800,
    "dim_medical_condition": 6,
    "dim_admission_type": 3,
    "dim_insurance": 5,
    "dim_medication": 5,
    "dim_test_result": 3,
}
MIN_MEAN_BILLING = 10000.0

# Category dimensions: (table, id column, name column, clean column).
CATEGORY_DIMS = (
    ("dim_medical_condition", "condition_id", "condition_name", "medical_condition"),
    ("dim_admission_type", "admission_type_id", "admission_type_name", "admission_type"),
    ("dim_insurance", "insurance_id", "provider_name", "insurance_provider"),
    ("dim_medication", "medication_id", "medication_name", "medication"),
    ("dim_test_result", "test_result_id", "result_name", "test_results"),
)

# Default allowed lateness of a month, in days.
DEFAULT_LATENESS_DAYS = 90
