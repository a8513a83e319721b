"""Business constants used by the company's source systems and reports."""

# A business day runs from this hour to the same hour of the next calendar day.
DAY_START_HOUR = 8

# Delivery statuses and cancellation reasons written by the dispatch system.
STATUS_DONE = "done"
STATUS_CANCELLED = "cancelled"
REASON_DELIVERED = "Order delivered"
REASON_TEST = "Test Order"

# Accounts and fleets used only for testing.
TEST_RESTAURANT = "Automated Checks Kitchen"
TRIAL_FLEETS = ("trial_kitchen", "not_yet_live")
COMPANY_TAG = "zuvo"
STAFF_LOGIN_MARKERS = ("demo", "test", COMPANY_TAG)

# Placeholder strings that the source systems use for missing values.
MISSING_VALUE_STRINGS = ("", "0", "None", "False")

# Audit event names. Every event other than a route acceptance comes from a fleet controller.
ACCEPT_ROUTE = "acceptRoute-clicked"
ASSIGN_DELIVERY = "assignDelivery-clicked"
ASSIGN_TO_DRIVER = "assignToDriver-clicked"
CONTROLLER_ACTIONS = {
    "assign_delivery": ASSIGN_DELIVERY,
    "assign_to_driver": ASSIGN_TO_DRIVER,
    "confirm_pickup": "confirmPickupTime-clicked",
    "cancel": "cancelDelivery-clicked",
    "reassign": "reassignDelivery-clicked",
    "unassign": "unassignDelivery-clicked",
}

# ERP model for people, company IDs by country, and the sentinel for missing integers.
PARTNER_MODEL = "res.partner"
UK_COMPANY_ID = 3
DE_COMPANY_ID = 5
ERP_MISSING_INT = -999999

# Staff planner: group names are one of two prefixes plus a fleet's display name.
DRIVER_GROUP_PREFIX = "Zuvo Drivers "
LEADER_GROUP_PREFIX = "Zuvo Team Leader "
UNPLANNED_GROUPS = ("Month salary", "placeholder")
SALARY_REGULAR = "1201"
SALARY_ON_CALL = "Half Salary"
SALARY_MONTHLY = "1"
GROUP_COLUMN_PREFIX = "employee_group_"

# Shifts longer than this are treated as missed logouts and do not count as worked time.
MAX_SHIFT_HOURS = 48

# GPS segments faster than this (metres per second) are treated as positioning errors.
MAX_RIDE_SPEED = 50.0
