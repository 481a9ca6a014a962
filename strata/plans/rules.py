"""Business values of the sales warehouse: code labels, bands and thresholds.

Operators take these as arguments; the warehouse passes the values below.
"""

from __future__ import annotations

import datetime as dt

#: "Today" of the warehouse: report ages, future birth dates and the audit use it.
AS_OF = dt.date(2025, 1, 1)

#: Oldest plausible birth date.
EARLIEST_BIRTH_DATE = dt.date(1900, 1, 1)

#: Marital status codes (trimmed, upper-cased) and their labels; others are Unknown.
MARITAL_STATUS = {"M": "Married", "S": "Separated"}

#: CRM gender codes and labels; others are Unknown.
CRM_GENDER = {"M": "Male", "F": "Female"}

#: ERP gender codes and labels; others, blank and NULL included, are Unknown.
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

#: Product line codes and labels; others are Unknown.
PRODUCT_LINE = {"R": "Road", "M": "Mountain", "S": "Other Sales", "T": "Touring"}

#: Country codes and names; NULL or blank is Unknown, other values stay as they came.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

#: Maintenance flags (upper-cased, not trimmed) and labels; others are OK.
MAINTENANCE = {"YES": "Good", "NO": "ALSO GOOD"}
MAINTENANCE_DEFAULT = "OK"

#: Label used when a code is unknown.
UNKNOWN = "Unknown"

#: Prefix some ERP customer keys carry.
ERP_KEY_PREFIX = "NAS"

#: Customer age bands: (upper bound inclusive, label); older or unknown ages get the last label.
AGE_BANDS = [(19, "Under 20"), (39, "20-39yrs"), (60, "40-59yrs")]
AGE_BAND_REST = "60 & up"

#: Customer value segments: months of history needed, and the sales threshold for VIP.
SEGMENT_MIN_MONTHS = 12
VIP_MIN_SALES = 5000

#: Product revenue segments: above the first bound High-Range, from the second Mid-Range.
HIGH_RANGE_ABOVE = 50000
MID_RANGE_FROM = 10000
