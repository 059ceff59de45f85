"""Settings for the city that the bike-share system serves."""

# Inclusive bounds of the service area, in degrees.
LATITUDE_RANGE = (41.6, 42.1)
LONGITUDE_RANGE = (-88.0, -87.4)

# Location and time zone for weather requests, and the country whose holidays apply.
WEATHER_LATITUDE = 41.88
WEATHER_LONGITUDE = -87.63
TIME_ZONE = "America/Chicago"
COUNTRY_CODE = "US"
