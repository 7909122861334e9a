"""Accepted line formats, as Java regular expressions.

Spark evaluates ``rlike`` and ``regexp_extract`` with java.util.regex, so ``\\S``,
``\\s``, ``\\d`` and ``\\w`` are ASCII classes and ``.`` stops at line terminators.
Each pattern is anchored at the first character and ignores any text after the
last field. A number is digits, optionally followed by a point and more digits; it
is never signed or empty.
"""

# Route line: "Origin","Dest". Matching is greedy, so "A","B","C" gives
# origin A","B and dest C; a space inside a code rejects the line.
AIRPORT_PAIR = r'^"(\S+)","(\S+)"'

# On-time line: Year,Month,DayofMonth,FlightDate,"UniqueCarrier","Origin","Dest",
# DepDelayMinutes,ArrDelayMinutes. The carrier may hold spaces and hyphens.
ONTIME = (r'^(\d+),(\d+),(\d+),(\d{4}-\d{2}-\d{2}),"(.+)","(\S+)","(\S+)",'
          r'(\d+\.?\d*),(\d+\.?\d*)')

# The same line as read by the carrier-ranking job: the carrier has no whitespace.
ONTIME_STRICT_CARRIER = (r'^(\d+),(\d+),(\d+),(\d{4}-\d{2}-\d{2}),"(\S+)","(\S+)","(\S+)",'
                         r'(\d+\.?\d*),(\d+\.?\d*)')

# Schedule line: Year,Month,DayofMonth,DayOfWeek,"UniqueCarrier","Origin","Dest",
# "CRSDepTime",DepDelayMinutes,"CRSArrTime",ArrDelayMinutes,Cancelled,Diverted.
SCHEDULE = (r'^(\d+),(\d+),(\d+),(\d+),"(.+)","(\S+)","(\S+)","(\d+)",(\d+\.?\d*),'
            r'"(\d+)",(\d+\.?\d*),(\d+\.?\d*),(\d+\.?\d*)')

# Common Log Format: ip ident user [time offset] "METHOD path PROTOCOL" status size.
ACCESS_LOG = (r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" '
              r'(\d{3}) (\d+)')

# Header lines of the on-time and schedule feeds contain this token.
HEADER_TOKEN = "UniqueCarrier"
