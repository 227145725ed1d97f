-- The two business centres.
SELECT anchor, lat::DOUBLE AS lat, lon::DOUBLE AS lon
FROM (VALUES ('centre', -33.8731, 151.2069), ('west', -33.8150, 151.0011)) t(anchor, lat, lon)
