"""Schema of an accident record."""

from typing import NamedTuple


class Field(NamedTuple):
    """A schema field: its name in exports and documents, its column name and its Spark type."""

    export_name: str
    name: str
    type: str


# The 46 fields of the accident export, in file order.
FIELDS = (
    Field("ID", "id", "string"),
    Field("Source", "source", "string"),
    Field("Severity", "severity", "bigint"),
    Field("Start_Time", "start_time", "timestamp_ntz"),
    Field("End_Time", "end_time", "timestamp_ntz"),
    Field("Start_Lat", "start_lat", "double"),
    Field("Start_Lng", "start_lng", "double"),
    Field("End_Lat", "end_lat", "double"),
    Field("End_Lng", "end_lng", "double"),
    Field("Distance(mi)", "distance_mi", "double"),
    Field("Description", "description", "string"),
    Field("Street", "street", "string"),
    Field("City", "city", "string"),
    Field("County", "county", "string"),
    Field("State", "state", "string"),
    Field("Zipcode", "zipcode", "string"),
    Field("Country", "country", "string"),
    Field("Timezone", "timezone", "string"),
    Field("Airport_Code", "airport_code", "string"),
    Field("Weather_Timestamp", "weather_timestamp", "timestamp_ntz"),
    Field("Temperature(F)", "temperature_f", "double"),
    Field("Wind_Chill(F)", "wind_chill_f", "double"),
    Field("Humidity(%)", "humidity_pct", "double"),
    Field("Pressure(in)", "pressure_in", "double"),
    Field("Visibility(mi)", "visibility_mi", "double"),
    Field("Wind_Direction", "wind_direction", "string"),
    Field("Wind_Speed(mph)", "wind_speed_mph", "double"),
    Field("Precipitation(in)", "precipitation_in", "double"),
    Field("Weather_Condition", "weather_condition", "string"),
    Field("Amenity", "amenity", "boolean"),
    Field("Bump", "bump", "boolean"),
    Field("Crossing", "crossing", "boolean"),
    Field("Give_Way", "give_way", "boolean"),
    Field("Junction", "junction", "boolean"),
    Field("No_Exit", "no_exit", "boolean"),
    Field("Railway", "railway", "boolean"),
    Field("Roundabout", "roundabout", "boolean"),
    Field("Station", "station", "boolean"),
    Field("Stop", "stop", "boolean"),
    Field("Traffic_Calming", "traffic_calming", "boolean"),
    Field("Traffic_Signal", "traffic_signal", "boolean"),
    Field("Turning_Loop", "turning_loop", "boolean"),
    Field("Sunrise_Sunset", "sunrise_sunset", "string"),
    Field("Civil_Twilight", "civil_twilight", "string"),
    Field("Nautical_Twilight", "nautical_twilight", "string"),
    Field("Astronomical_Twilight", "astronomical_twilight", "string"),
)

RECORD_COLUMNS = {field.name: field.type for field in FIELDS}

# Road features counted by the summaries, spelled as in the output. Amenity and Bump are flags
# too, but are never counted.
ROAD_FEATURES = (
    "Crossing",
    "Give_Way",
    "Junction",
    "No_Exit",
    "Railway",
    "Roundabout",
    "Station",
    "Stop",
    "Traffic_Calming",
    "Traffic_Signal",
    "Turning_Loop",
)

FEATURE_BY_FLAG = {feature.lower(): feature for feature in ROAD_FEATURES}

# The export ends in March of this year.
INCOMPLETE_YEAR = 2023
