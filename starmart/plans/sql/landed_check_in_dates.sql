-- The fourth field of each hotel bookings data line as a date (this file has no quoted fields).
SELECT line_no, CAST(CASE WHEN f IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                     '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                          THEN NULL ELSE f END AS DATE) AS check_in_date
FROM (SELECT line_no, coalesce(string_split(line, ',')[4], '') AS f FROM extract_lines
      WHERE file_name = 'hotel_bookings.csv' AND line_no > 0)
