-- Each request's status, with typed settings if it is accepted.
SELECT request_id, status,
    if(status = 'ok', box, NULL) AS bounds,
    if(status = 'ok', year_list, NULL) AS years,
    if(status = 'ok', side, NULL) AS chunk_size,
    if(status = 'ok', if(known, asked, 'nearest'), NULL) AS resampling,
    if(status = 'ok', known IS FALSE, NULL) AS fallback
FROM (SELECT *, resampling AS asked, resampling IN ('nearest', 'bilinear', 'cubic') AS known FROM checked_requests)
