"""Ticketing platform constants and business rules shared across jobs."""

# Job statuses.
OPEN = "open"
IN_PROGRESS = "in progress"
COMPLETE = "complete"

# The two job types that make up most of the work. The job type is stored in the equipment_name column.
SLICKLINE = "Slickline"
WATER = "Production Water-Bbl"
MAIN_JOB_TYPES = (SLICKLINE, WATER)

# Interval types in the time log.
WORK = "Work"
TIME_TYPES = (WORK, "En Route", "Haul", "Waiting")

# Change event types for job records.
CREATE = "create"
EDIT = "edit"
DELETE = "delete"

# The five major business regions, and the label for all others.
MAIN_REGIONS = ("UTE", "NBU 1", "NBU 9", "*CC", "BONAN")
OTHER_REGION = "OTHER"

# Equipment types whose logged minutes are reconciled and modelled.
LOGGED_TIME_EQUIPMENT = (161, 226, 235, 239, 249, 250, 255)

# Name of the worksheet that contains the time log.
TIME_LOG_SHEET = "time and latlong"

# Grouping key for comparable jobs.
EQUIPMENT_GROUP = ("equipment_name", "business_equipment_id")

# Values more than this many standard deviations from the group mean are outliers.
TRIM_WIDTH = 3

# Time is recorded in quarter-hour increments, so recorded and logged time may differ by this much.
TOLERANCE_HOURS = 0.25

# Yellow and red alert thresholds, as multiples of a job's expected hours.
YELLOW_FACTOR = 1.25
RED_FACTOR = 1.5

SEED = 42
