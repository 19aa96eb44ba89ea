"""Constants and patterns for parsing log lines."""

from gatehouse.functions.times import CLOCK_TIME, ISO_DATE

# Prefixes of the lines to check first when triaging a failure.
ERROR_PREFIXES = ("Exception", "Error")

# Prefix of a chained exception in a stack trace.
CAUSE_PREFIX = "Caused by: "

# An entry starts with a timestamp and log level; other lines continue the previous entry.
LOG_TIME = f"{ISO_DATE} {CLOCK_TIME}"
LOG_TIME_LENGTH = len("2024-01-01 00:00:00")
LOG_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")

# Matches everything before the message in a line that reports a problem: a WARN or ERROR entry
# header, the prefixes that start or continue a stack trace, and exception class names.
PROBLEM_PREFIX_PATTERN = (
    rf"\A(?:{LOG_TIME} (?:WARN|ERROR) (?:[\w.$]++: )?"
    rf"|{CAUSE_PREFIX}|Exception in [^:]*+: |[\w.$]*(?:Exception|Error): )++"
)
