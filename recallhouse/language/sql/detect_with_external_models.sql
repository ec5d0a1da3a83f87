-- With the ready-made detectors plugged in as model files, the labels are the usual ones.
-- uses: transform_notes
SELECT * FROM transform_notes
