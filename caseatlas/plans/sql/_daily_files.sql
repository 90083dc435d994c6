-- Latest copy of every daily file path whose header is one of the five layouts.
WITH copies AS (
    SELECT file_path, fetched_at,
           regexp_replace(max(CASE WHEN line_no = 1 THEN line END), '^\x{FEFF}', '') AS header
    FROM report_lines
    GROUP BY file_path, fetched_at
),
files AS (
    SELECT c.file_path, c.fetched_at,
           CASE c.header
               WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered' THEN 1
               WHEN 'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude' THEN 2
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key' THEN 3
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio' THEN 4
               WHEN 'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio' THEN 5
           END AS layout,
           CAST(try_strptime(substr(regexp_extract(c.file_path, '([^/]*)$', 1), 1, 10), '%m-%d-%Y') AS DATE)
               AS file_date
    FROM copies c
    WHERE c.fetched_at = (SELECT max(l.fetched_at) FROM copies l WHERE l.file_path = c.file_path)
)
SELECT file_path, fetched_at, layout, file_date FROM files WHERE layout IS NOT NULL
