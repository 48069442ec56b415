SELECT express_id, express_code, first_scan FROM (@first_parcel_scan@) x
