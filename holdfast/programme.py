"""Health programme constants and default settings for outreach campaigns."""

from datetime import date, timedelta

# Observation window: full UTC weeks starting on a Monday. WINDOW_END is exclusive.
WINDOW_START = date(2025, 6, 2)
WINDOW_WEEKS = 8
WINDOW_END = WINDOW_START + timedelta(weeks=WINDOW_WEEKS)
SNAPSHOT_DAYS = tuple(
    WINDOW_START + timedelta(weeks=week + 1) for week in range(WINDOW_WEEKS)
)

# ICD-10 codes prioritised by care pathways, mapped to their condition names.
PRIORITY_CONDITIONS = {
    "E11.9": "diabetes",
    "I10": "hypertension",
    "Z71.3": "diet_counseling",
}

# Keywords that mark a page as relevant to a priority diagnosis.
CONDITION_TERMS = {
    "E11.9": ("diabetes", "glucose", "insulin", "hba1c"),
    "I10": ("hypertension", "blood pressure"),
    "Z71.3": ("nutrition", "diet", "fiber"),
}

# Keywords used to assign a page to each of the programme's health topics.
TOPIC_TERMS = {
    "nutrition": ("nutrition", "diet", "fiber"),
    "activity": ("exercise", "cardio", "strength"),
    "sleep": ("sleep", "apnea"),
    "stress": ("stress", "mindfulness", "meditation"),
    "diabetes": ("diabetes", "glucose", "insulin", "hba1c"),
    "heart": ("heart", "hypertension", "cholesterol", "blood pressure"),
}

SEED = 42
TRAIN_SHARE = 0.9
CHURN_THRESHOLD = 0.5
OUTREACH_SHARE = 0.29

# The cost ratio is the cost of contacting a member divided by the cost of losing one.
COST_RATIO = 0.2
COST_RATIOS = (0.1, 0.2, 0.25, 0.3, 0.4)
OUTREACH_PERCENTS = tuple(range(1, 100, 2))
