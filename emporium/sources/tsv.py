"""Options for tab-separated files that give every text back as it was.

NULL is ``\\N``, an empty text is a pair of quotes, and quotes inside a text are doubled. The one text that cannot be told
from NULL is ``\\N`` itself. Texts may hold line breaks, so a file is read by one task; writers make many files.
"""

_COMMON = {"sep": "\t", "nullValue": "\\N", "escape": '"', "dateFormat": "yyyy-MM-dd",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE = _COMMON | {"emptyValue": '""'}
READ = _COMMON | {"emptyValue": "", "multiLine": "true"}
