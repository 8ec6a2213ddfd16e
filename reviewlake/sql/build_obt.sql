WITH {{obt}}
SELECT * FROM obt
