"""Default parameters of the pipeline.

Every value here is only a default: the operators take them as arguments.
"""

# Site prefix whose path holds "<type>/<id>"; 23 characters long.
SITE_PREFIX = "http://www.example.com/"

# Substrings that mark a URL as site content (matched case-sensitively).
CONTENT_KEYWORDS = ("code", "article", "video")

# Zone in which log times are shown as local wall-clock text.
LOCAL_ZONE = "Asia/Shanghai"

# Java-style pattern of the bracketed access-log time, e.g. "10/Jan/2024:00:01:02 +0800".
LOG_TIME_PATTERN = "d/MMM/yyyy:HH:mm:ss Z"

# Layout of normalized local times and of the day partition value.
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyyMMdd"

# Token positions in a raw log line split on single spaces.
RAW_IP_TOKEN = 0
RAW_TIME_TOKENS = (3, 4)
RAW_STATUS_TOKEN = 8
RAW_TRAFFIC_TOKEN = 9
RAW_URL_TOKEN = 11
RAW_MIN_TOKENS = 12

# Reject reasons, in the order the cleaning tests them.
REJECT_REASONS = ("bad_traffic", "short_url", "bad_id", "short_time", "null_in_url")

# Outcomes of a formatted log line that are filtered rather than rejected.
FILTER_OUTCOMES = ("no_keyword", "field_count")
KEPT_OUTCOME = "kept"

# City given to addresses that no IP range covers.
UNKNOWN_CITY = "unknown"

# Words that mark the user agent of a crawler.
CRAWLER_WORDS = ("bot", "crawl", "spider")

# Default report parameters.
REPORT_KIND = "video"
TOP_N_PER_CITY = 5
