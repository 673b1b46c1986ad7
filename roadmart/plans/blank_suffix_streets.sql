-- Raw street rows whose suffix is exactly the empty string.
SELECT * FROM streets WHERE suffix = ''
