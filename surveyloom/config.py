"""Fixed vocabulary of the driver questionnaire.

Everything a report needs to know about the questionnaire itself lives here:
platform prefixes, answer labels, the order in which ordered answers are
printed, and the default sample-size gates. Views and measures import these
names instead of spelling the labels inline.
"""

from __future__ import annotations

# Column prefixes and display names of the two platforms: the home platform
# first, then its competitor.
HOME = "snapp"
RIVAL = "tapsi"
PLATFORMS = (HOME, RIVAL)
PLATFORM_NAME = {HOME: "Snapp", RIVAL: "Tapsi"}

YES = "Yes"
FULL_TIME = "Full-Time"
PART_TIME = "Part-Time"
MALE = "Male"
YOUNG = "18_to_35"
ALL_DRIVERS = "All Drivers"
EXCLUSIVE = "Snapp Exclusive"
JOINT = "Joint"

# Sort key given to any answer that is not in a listed order.
UNKNOWN_RANK = 99

# Incentive amount brackets, in report order (they overlap, so the order is a
# list and cannot be derived from the text).
INCENTIVE_BRACKETS = (
    "<20k", "20_40k", "40_60k", "<50k", "50_100k", "50_200k", "50_250k",
    "60_80k", "80_100k", "< 100k", "100_150k", "100_200k", "100_250k",
    "150_200k", "200_300k", "200_400k", "250_500k", "300_500k", "400_600k",
    "500_750k", ">500k", "600_800k", "750k_1m", "800k_1m", "1m_1.25m", ">1m",
    "1.25m_1.5m", ">1.5m",
)

# How long an incentive stayed active, shortest first.
INCENTIVE_DURATIONS = ("Few Hours", "1 Day", "1_6 Days", "7 Days", ">7 Days")

# How long a driver was inactive on the competitor before its incentive.
INACTIVITY_BUCKETS = (
    "Same Day", "1_3 Day Before", "3_7 Days Before", "8_14 Days Before",
    "15_30 Days_Before", "1_2 Month Before", "2_3 Month Before",
    "3_6Month Before", ">6 Month Before",
)
# The first five inactivity buckets are under one month, the last four over.
INACTIVITY_BANDS = {
    "under_1_month": INACTIVITY_BUCKETS[:5],
    "over_1_month": INACTIVITY_BUCKETS[5:],
}

# Weekly hours on the platform, least first.
ACTIVE_TIME = (
    "few hours/month", "<20hour/mo", "5_20hour/week", "20_40h/week",
    ">40h/week", "8_12hour/day", ">12h/day",
)

# Time on the home platform, shortest first.
TENURE_CODES = (
    "less_than_1_month", "1_to_3_months", "less_than_3_months",
    "3_to_6_months", "6_months_to_1_year", "6_to_12_months", "1_to_2_years",
    "2_to_3_years", "3_to_4_years", "4_to_5_years", "5_to_6_years",
    "6_to_7_years", "3_to_7_years", "more_than_7_years",
)

# Persona dimensions of the weekly report: (dimension name, column, ordered levels).
PERSONA_DIMENSIONS = (
    ("Activity Type", "active_time", ACTIVE_TIME),
    ("Age Group", "age_group", ("18_to_35", "more_than_35")),
    ("Education", "edu", ("0", "1")),
    ("Marital Status", "marr_stat", ("0", "1")),
    ("Gender", "gender", ("Female", "Male")),
    ("Cooperation Type", "cooperation_type", ("Full-Time", "Part-Time")),
)

# Incentive type flags of the wide table (option suffix, display label, short key).
INCENTIVE_TYPES = (
    ("pay_after_ride", "Pay After Ride", "pay_after_ride"),
    ("pay_after_income", "Pay After Income", "pay_after_income"),
    ("income_guarantee", "Income Guarantee", "income_guarantee"),
    ("ride_based_commission_free", "Ride-Based Commission-free", "ride_based_cf"),
    ("earning_based_commission_free", "Earning-based Commission-free", "earning_based_cf"),
    ("commission_free_on_some_trips", "Commission Free on some trips", "cf_some_trips"),
)
MONEY_TYPES = ("pay_after_ride", "pay_after_income", "income_guarantee")
FREE_TYPES = ("ride_based_commission_free", "earning_based_commission_free")
CATEGORY_FREE = "Free-Commission"
CATEGORY_BOTH = "Money & Free-commission"
CATEGORY_MONEY = "Money"

# Reasons for low incentive satisfaction (option suffix, display label, short key).
DISSATISFACTION_REASONS = (
    ("not_available", "Not Available", "not_available"),
    ("improper_amount", "Improper Amount", "improper_amount"),
    ("no_time_todo", "No Time todo", "no_time"),
    ("difficult", "difficult", "difficult"),
    ("non_payment", "Non Payment", "non_payment"),
)
# The home platform is asked about its last incentive, the competitor about its incentive.
DISSATISFACTION_QUESTION = {
    HOME: "snapp_last_incentive_unsatisfaction",
    RIVAL: "tapsi_incentive_unsatisfaction",
}

# Navigation apps listed per platform (answer text, short key).
NAVIGATION_APPS = (
    ("Neshan", "neshan"),
    ("Balad", "balad"),
    ("No Navigation App", "none"),
    ("Google Map", "googlemap"),
    ("Waze", "waze"),
    ("In-App Navigation", "inapp"),
)
NAVIGATION_LISTED = {
    HOME: ("Neshan", "Balad", "No Navigation App", "Google Map", "Waze"),
    RIVAL: ("Neshan", "Balad", "No Navigation App", "In-App Navigation"),
}

# The platforms' car services, as their questions are named.
CAR_SERVICES = ("snappcarfix", "tapsigarage")
# Stages of a trip at which GPS fails (answer text, short key).
GPS_STAGES = (
    ("Before Accept", "before_accept"),
    ("On the way to origin", "to_origin"),
    ("During Trip", "during_trip"),
    ("Never", "never"),
)

# Types of upload columns that are known by name; the others are found from their values.
UPLOAD_COLUMN_TYPES = {
    "snapp_ride": "float", "tapsi_ride": "float", "snapp_incentive": "float", "weeknumber": "int", "active_joint": "int",
    "_source_file": "str", "age_group": "str", "cooperation_type": "str",
}

# Default minimum bases.
GATE_WEEKLY = 100
GATE_CITY = 20
GATE_CITY_WEEK = 10
GATE_DEMOGRAPHIC = 10
GATE_TENURE = 50
GATE_INCENTIVE_CITY = 5
GATE_MEASURE = 30

# Upload files are named after their survey week: 'Data Raw Driver 2603.xlsx'.
SOURCE_FILE_WEEK_PATTERN = r"^Data Raw Driver (\d{4})\.xlsx$"
# Century offset used when only the survey week number is known.
WEEKNUMBER_FALLBACK_BASE = 2500
