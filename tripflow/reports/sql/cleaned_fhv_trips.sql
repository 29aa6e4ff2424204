-- For-hire trips with both base numbers stripped of spaces and with a to z in upper case.
SELECT *,
       nullif(translate(trim(dispatching_base_num, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS base,
       nullif(translate(trim(affiliated_base_number, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS own_base
FROM fhv_tripdata
