"""Registry codes and their display labels for reports."""

# Terminal statuses: the trial either completed as planned or stopped before its endpoint.
COMPLETED = "COMPLETED"
ABANDONED = ("TERMINATED", "WITHDRAWN", "SUSPENDED")

# Registry code for an unreported status or sponsor class.
UNKNOWN = "UNKNOWN"

# Status codes and their labels.
STATUS_LABELS = {
    "COMPLETED": "Completed",
    "TERMINATED": "Terminated",
    "WITHDRAWN": "Withdrawn",
    "SUSPENDED": "Suspended",
    "RECRUITING": "Recruiting",
    "ACTIVE_NOT_RECRUITING": "Active, not recruiting",
    "NOT_YET_RECRUITING": "Not yet recruiting",
    "ENROLLING_BY_INVITATION": "Enrolling by invitation",
    "UNKNOWN": "Unknown",
}

# Phase codes and their labels; the first four are the main phases.
PHASE_LABELS = {
    "PHASE1": "Phase I",
    "PHASE2": "Phase II",
    "PHASE3": "Phase III",
    "PHASE4": "Phase IV",
    "EARLY_PHASE1": "Early Phase I",
    "PHASE0": "Early Phase I",
    "NA": "Not Applicable",
}
MAIN_PHASES = ("PHASE1", "PHASE2", "PHASE3", "PHASE4")

# Comparable sponsor classes and their labels.
SPONSOR_CLASS_LABELS = {
    "INDUSTRY": "Industry",
    "NIH": "NIH",
    "OTHER_GOV": "Other Government",
    "NETWORK": "Network",
    "FED": "Federal",
    "INDIV": "Individual",
    "OTHER": "Other",
}
INDUSTRY = "INDUSTRY"

# Enrollment band labels and the inclusive lower bound of each band after the first.
ENROLLMENT_BANDS = ("<50", "50-99", "100-199", "200-499", "500-999", "1000+")
ENROLLMENT_EDGES = (50, 100, 200, 500, 1000)

# Condition names containing this keyword refer to healthy volunteers rather than an illness.
NON_MEDICAL_WORD = "healthy"

# Placeholder labels for unnamed sponsors, missing values and rollup totals.
UNNAMED_SPONSOR = "Unknown"
NONE_LABEL = "(none)"
ALL_LABEL = "(all)"
