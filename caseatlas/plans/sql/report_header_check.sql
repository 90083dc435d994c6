-- Header, layout and record count of every daily file copy.
WITH copies AS (
    SELECT file_path, fetched_at,
           max(line) FILTER (WHERE line_no = 1) AS raw_header,
           CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS records
    FROM report_lines
    GROUP BY file_path, fetched_at
),
h AS (
    SELECT file_path, fetched_at, records,
           CASE WHEN starts_with(raw_header, chr(65279)) THEN substr(raw_header, 2) ELSE raw_header END AS header
    FROM copies
),
l AS (
    SELECT *, CASE header
        WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered' THEN 1
        WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude' THEN 2
        WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key' THEN 3
        WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio' THEN 4
        WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio' THEN 5
        END AS layout
    FROM h
)
SELECT file_path, fetched_at, header, CAST(layout AS INTEGER) AS layout, layout IS NOT NULL AS accepted, records
FROM l
