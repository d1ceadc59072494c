"""HR sheet column names and constants shared across jobs."""

EMPLOYEE_ID = "employee_id"
REQUEST_ID = "request_id"
LABEL = "attrition"
TARGET = "target"
PROBABILITY = "prediction_prob"
PREDICTION = "prediction"

TENURE = "years_at_company"
# Durations that are bounded by tenure and strongly correlated with it.
TENURE_SPANS = (
    "years_in_current_role",
    "years_since_last_promotion",
    "years_with_curr_manager",
)
MEASURES = (
    "age",
    TENURE,
    "monthly_income",
    "distance_from_home",
    "job_level",
    "percent_salary_hike",
    "performance_rating",
    *TENURE_SPANS,
)
SATISFACTION = "job_satisfaction"
NUMBERS = (*MEASURES, SATISFACTION)
ORDINALS = ("job_level", "performance_rating", SATISFACTION)
CATEGORIES = (
    "gender",
    "department",
    "education",
    "marital_status",
    "job_role",
    "over_time",
    "business_travel",
)
FEATURES = (*NUMBERS, *CATEGORIES)

SEED = 42
EXPERIMENT = "leaver-risk"

# Inclusive probability thresholds for predicting attrition during evaluation and scoring.
TEST_CUTOFF = 0.3232
SCORING_CUTOFF = 0.4
