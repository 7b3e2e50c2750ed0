-- uses: located_reports
SELECT * FROM located_reports
