"""Descriptions of the published tables and columns, stored as catalog metadata."""

TABLE_DESCRIPTIONS = {
    "raw_trials": "One row per trial record as extracted; ids may be repeated or missing.",
    "condition_map": "One row per curated spelling of a condition, with its target and its flaws.",
    "condition_targets": "One row per mapped spelling, with the name that the marts give it.",
    "disputed_records": "One row per record of a trial whose records disagree on the outcome.",
    "stg_trials": "One row per raw record, with its dates parsed and validated.",
    "int_condition_normalized": "One row per spelling of a condition in use, with its name.",
    "fct_trials": "One row per trial record, with its dimension keys, outcome and durations.",
    "dim_date": "One row per day of the calendar, without gaps.",
    "dim_status": "One row per recruitment status in use, with the outcome that it stands for.",
    "dim_phase": "One row per phase code in use.",
    "dim_sponsor": "One row per lead sponsor, told apart by class and name.",
    "dim_condition": "One row per spelling of a condition, numbered by its normalized name.",
    "dim_country": "One row per country that hosts a site.",
    "dim_intervention_type": "One row per kind of intervention that is tested.",
    "brg_trial_phase": "One row per phase that a trial record lists.",
    "brg_trial_condition": "One row per condition that a trial record lists, repeats included.",
    "brg_trial_country": "One row per country that a trial record lists.",
    "brg_trial_intervention": "One row per kind of intervention that a trial record lists.",
}

# A column name has the same meaning in every table that uses it.
COLUMN_DESCRIPTIONS = {
    "nct_id": "The id under which the registry lists the trial.",
    "overall_status": "The recruitment status as the registry codes it.",
    "is_completed": "Whether the status is COMPLETED.",
    "is_abandoned": "Whether the status is TERMINATED, WITHDRAWN or SUSPENDED.",
    "is_concluded": "Whether the trial is completed or abandoned.",
    "start_date": "When the first participant joined, or is expected to.",
    "primary_completion_date": "When the main measurement ended, or is expected to.",
    "completion_date": "When the trial ended, or is expected to.",
    "study_first_posted_date": "When the trial was registered, which can be after its start.",
    "enrollment_count": "How many people took part, or are planned to if enrollment_type says so.",
    "locations_count": "The number of sites.",
    "duration_days": "Days from start to completion; null if either date is unusable.",
    "reporting_lag_days": "Days from the end of the main measurement to completion.",
    "lead_sponsor_class": "The kind of organisation that leads the trial.",
    "condition_name_raw": "A condition as it is spelled in the records, without outer spaces.",
    "condition_name_normalized": "The curated name for the spelling, or else the spelling itself.",
    "condition_name": "The normalized name of the condition.",
    "is_main_phase": "Whether the phase is one of I to IV.",
    "day_of_week": "From 0 for Sunday to 6 for Saturday.",
}
