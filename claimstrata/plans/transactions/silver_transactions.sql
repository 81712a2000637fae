SELECT * EXCLUDE (delivered_on) FROM conformed
