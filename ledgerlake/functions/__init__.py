"""Column expressions shared by the jobs; all run inside the JVM."""

from ledgerlake.functions.attachments import attachment_state, data_uri
from ledgerlake.functions.categories import category_clean, category_position, is_known_category
from ledgerlake.functions.dates import date_label, day_label, utc_date
from ledgerlake.functions.text import expense_label, money_text, with_percent_text

__all__ = [
    "attachment_state", "data_uri",
    "category_clean", "category_position", "is_known_category",
    "date_label", "day_label", "utc_date",
    "expense_label", "money_text", "with_percent_text",
]
