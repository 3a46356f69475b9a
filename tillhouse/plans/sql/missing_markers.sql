-- The spellings of "no value" that spreadsheets and CSV exporters write.
SELECT unnest(['NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan',
               '-NaN', '-nan', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS marker
