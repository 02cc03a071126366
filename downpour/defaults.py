"""Default parameters of the analyses. Every function takes these as arguments; these are
only the values used when the caller gives none."""

# Cities analysed by default, matched by exact name.
TARGET_CITIES = (
    "Los Angeles", "San Francisco", "Dallas", "Houston", "Boston",
    "Chicago", "New York", "Miami", "Atlanta", "Seattle",
)

# Traffic event types analysed by default, matched exactly.
TRAFFIC_TYPES = (
    "Accident", "Broken-Vehicle", "Congestion", "Construction",
    "Event", "Lane-Blocked", "Flow-Incident",
)

# Cities of the severity-by-rain-level table.
IMPACT_CITIES = ("Chicago", "Houston", "Los Angeles", "San Francisco")

# Weather type treated as rain, and the label of traffic rows that match no rain interval.
RAIN = "Rain"
NO_WEATHER = "No Weather Event"

# Ordinal rain level of each rain severity text; any other text, or null, is level 0.
RAIN_LEVELS = (("Light", 1), ("Moderate", 2), ("Heavy", 3))

# Result collection of each document type.
COLLECTIONS = (
    ("analyze_city", "traffic_weather_analysis"),
    ("traffic_types_distribution", "traffic_distribution_analysis"),
    ("traffic_types_by_weather", "weather_impact_analysis"),
    ("rain_severity_proportion", "rain_proportion_analysis"),
)

# Column names of the traffic feed, in the order the feed publishes them.
TRAFFIC_FEED_COLUMNS = (
    "EventId", "Type", "Severity", "TMC", "Description", "StartTime(UTC)", "EndTime(UTC)",
    "TimeZone", "LocationLat", "LocationLng", "Distance(mi)", "AirportCode", "Number",
    "Street", "Side", "City", "County", "State", "ZipCode",
)

# Absolute difference of mean severity above which a city and type is flagged.
TREND_THRESHOLD = 0.1

# Width of the time bins the interval join keys on, in seconds (one day).
JOIN_BIN_SECONDS = 86_400

# Time bins after which the numbers of the interval join start again.
BIN_CYCLE = 4_096
