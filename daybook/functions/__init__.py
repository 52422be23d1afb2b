"""Column expressions shared by the jobs; all run inside the JVM."""

from daybook.functions.cents import cents
from daybook.functions.dates import lenient_date, date_parts
from daybook.functions.moments import moment_date, moment_reads

__all__ = ["cents", "lenient_date", "date_parts", "moment_date", "moment_reads"]
